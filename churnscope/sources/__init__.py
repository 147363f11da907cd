"""Readers and writers: raw exports, CSV, JDBC and committed Parquet tables."""
