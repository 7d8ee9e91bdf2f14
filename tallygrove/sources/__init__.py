"""Readers and writers for Parquet tables, CSV files and folders of committed snapshots."""
