"""Column expressions for timestamps, amounts, names, JSON records and sketches."""
