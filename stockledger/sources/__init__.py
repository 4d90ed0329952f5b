"""Table schemas and typed reads and writes."""
