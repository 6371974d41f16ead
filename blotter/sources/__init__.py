"""Readers and writers for Parquet tables, CSV files, the catalog, JDBC and scratch space."""
