"""I/O for Parquet tables, CSV files, scratch storage and versioned output."""
