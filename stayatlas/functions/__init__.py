"""Column expressions and two small HTML helpers that run on executors."""
