"""Readers and writers for CSV folders, Parquet tables, multi-table snapshots and databases."""
