"""Column expressions for tokens, timestamps, numbers and category labels."""
