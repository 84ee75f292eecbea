"""Column expressions: strict typing of raw event texts."""
