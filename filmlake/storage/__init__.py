"""Versioned Parquet tables and Hadoop file-system helpers."""
