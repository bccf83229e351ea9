"""Table readers and writers for Parquet, CSV and the audit store."""
