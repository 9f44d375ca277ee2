"""Readers and writers: the archive's Parquet tables, game CSV files, report folders."""
