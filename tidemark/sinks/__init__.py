"""Durable sinks: atomically committed Parquet tables, the migration destination and text files."""
