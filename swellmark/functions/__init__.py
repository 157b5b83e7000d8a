"""Column expressions for the archive's names, numeric values, timestamps and coordinates."""
