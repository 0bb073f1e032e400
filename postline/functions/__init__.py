"""Column expressions. They run inside Spark's generated code, never in Python."""
