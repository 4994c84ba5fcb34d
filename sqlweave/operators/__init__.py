"""Relational operators: skew-safe match flags, shipped-set joins, set operations,
hourly series with volume batches, and evenly spread sampling."""
