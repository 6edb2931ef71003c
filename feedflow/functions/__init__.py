"""Column expressions that use only Spark SQL built-ins and work in both batch and streaming."""
