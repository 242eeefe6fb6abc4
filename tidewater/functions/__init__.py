"""Column expressions: parsing, naming, projection and statistics helpers."""
