"""Readers and writers for Parquet tables, raw files, versioned tables and SQL databases."""
