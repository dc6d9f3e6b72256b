"""Readers and writers: Parquet source tables, CSV files, JDBC and the table workspace."""
