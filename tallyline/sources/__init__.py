"""Readers and writers for declared tables, CSV, partitioned Parquet and incrementally merged tables."""
