"""Readers and writers for Parquet datasets, incoming CSV files, JSON records and the store."""
