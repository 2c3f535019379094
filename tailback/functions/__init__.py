"""Column expressions using Spark built-in functions, all independent of the session time zone."""
