"""Column expressions for parsing, formatting and decoding individual values."""
