"""Scans, writers and generators: CSV and Parquet reads, partition-replacing
writes, JDBC loads, file listings and synthetic tables."""
