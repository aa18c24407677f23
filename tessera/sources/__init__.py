"""Readers: parquet tables, CSV upload files (batch and stream), partitioned folders, rate streams."""
