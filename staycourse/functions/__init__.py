"""Column-level helpers that build Spark SQL expressions."""
