"""Readers: input tables, JSON and CSV file trees, partitioned Parquet datasets."""
