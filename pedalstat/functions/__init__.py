"""Column expressions: parsing, calendar labels, and distribution functions."""
