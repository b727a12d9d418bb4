"""Table schemas and their DataFrame readers and writers."""
