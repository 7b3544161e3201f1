"""Column expressions and constants of the solvency rules."""
