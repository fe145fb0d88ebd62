"""I/O for CSV exports, Parquet stores and the metadata that makes writes restartable."""
