"""Column expressions. All use built-in Spark functions and work on batch and streaming DataFrames."""
