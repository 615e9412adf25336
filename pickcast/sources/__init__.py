"""Readers and writers for Parquet folders, relational databases, CSV files and published tables."""
