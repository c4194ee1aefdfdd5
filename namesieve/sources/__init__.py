"""Source readers, table storage and report I/O."""
