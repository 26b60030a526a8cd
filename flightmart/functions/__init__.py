"""Column expressions that use only Spark built-in functions. A `str` argument is a column name."""
