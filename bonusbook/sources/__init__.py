"""Readers and writers for Parquet tables, CSV files, JSON reports and catalog tables."""
