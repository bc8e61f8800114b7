"""Column expressions for links, posting fields, text and time."""
