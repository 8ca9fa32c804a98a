"""Column expressions built from Spark functions. All are independent of the session time zone."""
