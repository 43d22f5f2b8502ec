"""Column-expression helpers used across the library."""
