"""Column expressions: keys, casts, timestamps, JSON validation and box-score metrics."""
