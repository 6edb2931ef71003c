"""Storage for job output: partitioned datasets, merge tables and scratch space."""
