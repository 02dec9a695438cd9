"""Column expressions built from native Spark SQL functions, for batch and streaming use."""
