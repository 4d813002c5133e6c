"""Column expressions used across the library; all built from Spark built-ins."""
