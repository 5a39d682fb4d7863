"""I/O for file listings, Parquet, JSON Lines, the job log and stored tables."""
