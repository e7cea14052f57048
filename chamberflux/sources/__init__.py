"""Reading archive tables and writing or reading result datasets."""
