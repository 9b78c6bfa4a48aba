"""Readers and writers for point files, Parquet tables, saved models and versioned results."""
