"""Incidents stored by row key in sorted Parquet buckets, for point lookups and range scans."""
