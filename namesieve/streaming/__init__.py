"""Structured Streaming jobs for customer updates, watchlist updates and file deliveries."""
