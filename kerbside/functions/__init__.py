"""Column expressions and small executor-side helpers. Nothing here reads or writes a table."""
