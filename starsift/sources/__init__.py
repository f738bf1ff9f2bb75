"""I/O for Parquet tables, JSON Lines, persisted results and working directories."""
