"""Readers and writers: Parquet tables, yearly CSV files, CSV exports and versioned tables."""
