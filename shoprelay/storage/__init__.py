"""Job state persisted between runs as Parquet folders on shared storage."""
