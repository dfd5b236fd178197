"""Readers for landed feeds: declared schemas, TSV/JSON/Parquet readers, zip archives
and the raw feed-line parser with its quarantine."""
