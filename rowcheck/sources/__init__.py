"""Readers and writers: Parquet tables, CSV and JSON landing files, the rule catalogue."""
