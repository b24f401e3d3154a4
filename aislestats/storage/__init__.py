"""Storage layer: working directories, Parquet tables and published JSON files."""
