"""Column expressions for the posting rules, built only from Spark SQL built-ins."""
