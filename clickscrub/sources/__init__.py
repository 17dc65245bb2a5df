"""Readers: the Parquet landing tables, delivered CSV files and file listings."""
