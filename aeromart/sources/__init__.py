"""Readers for source data: Parquet tables, CSV files, raw text lines and HTML tables."""
