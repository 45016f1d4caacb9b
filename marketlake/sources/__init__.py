"""Readers and writers: landing zone, bronze JSON, silver and gold Parquet, catalog."""
