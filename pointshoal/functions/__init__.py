"""Column expressions for distances, deterministic sampling and line parsing, using only built-in Spark functions."""
