"""Readers and writers: Parquet tables, survey CSV files and per-iteration snapshots."""
