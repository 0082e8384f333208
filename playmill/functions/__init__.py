"""Column expressions that use only built-in Spark functions. Input columns are passed as SQL identifiers."""
