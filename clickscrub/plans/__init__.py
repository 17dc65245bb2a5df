"""Complete jobs and reports over a folder of shop tables, each ``(spark, tables_dir, ...)``."""
