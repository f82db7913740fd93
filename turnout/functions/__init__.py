"""Column expressions built from native Spark functions, and their supporting constants."""
