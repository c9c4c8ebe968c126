"""Column expressions for cleansing and parsing feed text, using only Spark built-ins."""
