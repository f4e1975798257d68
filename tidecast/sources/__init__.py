"""Readers and writers: Parquet tables, CSV landing files, catalog tables."""
