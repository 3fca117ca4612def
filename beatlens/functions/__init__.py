"""Column expressions built only from native Spark functions."""
