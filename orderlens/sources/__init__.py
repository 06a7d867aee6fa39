"""Readers and writers: Parquet tables, order CSV files, payment JSON Lines files."""
