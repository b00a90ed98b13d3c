"""Readers and writers for spreadsheets, Parquet tables, CSV exports and commit-based incremental tables."""
