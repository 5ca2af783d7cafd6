"""Readers and writers: Parquet tables, CSV, database text dumps, JSON documents, JDBC."""
