"""Writers: the cleaned per-date Parquet folders, landing tables and audit tables."""
