"""Readers and writers for datasets, text, Parquet, literal rows and platform logs."""
