"""Readers and writers: Parquet tables, numbered text lines, key/value text, TSV and CSV."""
