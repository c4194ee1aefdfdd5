"""Column expressions: text cleansing, match keys, scores and join keys."""
