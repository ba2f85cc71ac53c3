"""Column helpers from Spark's built-in functions, and vectorised caller-supplied functions."""
