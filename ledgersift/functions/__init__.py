"""Column expressions: they compute one row at a time and start no job."""
