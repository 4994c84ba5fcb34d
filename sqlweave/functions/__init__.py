"""Column expressions: packed click fields, payload decoding, text cleaning, map merging and
named SQL aggregates."""
