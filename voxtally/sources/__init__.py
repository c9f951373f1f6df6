"""Readers and writers: Parquet tables, the raw feed, CSV and the versioned warehouse."""
