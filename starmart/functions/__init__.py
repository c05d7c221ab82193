"""Column expressions: time conversions, calendar parts, casts and hash keys."""
