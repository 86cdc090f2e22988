"""Readers and writers: CSV, Parquet, Arrow IPC, shard folders and footer audits."""
