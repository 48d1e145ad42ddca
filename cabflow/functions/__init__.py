"""Column -> Column helpers built only from Spark built-in expressions."""
