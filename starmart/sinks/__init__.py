"""Writers: CSV extracts, Parquet datasets, persistent tables and their layouts."""
