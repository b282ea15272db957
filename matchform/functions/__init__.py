"""Column expressions: dates, match arithmetic and class probabilities."""
