"""Readers and writers: Parquet tables, CSV export lines and JSON scoring requests."""
