"""Readers and writers: Parquet tables, JDBC scans and Parquet exports."""
