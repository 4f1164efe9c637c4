"""Column expressions: type families and normalisation rules."""
