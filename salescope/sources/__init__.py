"""Table schemas, readers and publishing."""
