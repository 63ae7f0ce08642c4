"""Column expressions for time arithmetic, tokenization and strict JSON parsing."""
