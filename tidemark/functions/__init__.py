"""Column expressions for document names, timestamps, typed fields, checksums and metric lines."""
