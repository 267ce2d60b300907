"""Readers and writers: nested exports, CSV extracts and stored Parquet tables."""
