"""Warehouse models, reports and batch jobs. Job functions take (spark, source_dir)."""
