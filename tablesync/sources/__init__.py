"""Readers and writers: named tables, the Parquet stage, catalog listings and target tables."""
