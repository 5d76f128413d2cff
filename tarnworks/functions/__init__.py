"""Column expressions built from Spark functions. None of them raises on invalid data."""
