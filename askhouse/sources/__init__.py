"""Readers and writers: XML, staged Parquet, JDBC and the shared scratch directory."""
