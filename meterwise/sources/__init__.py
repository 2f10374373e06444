"""Readers of the meter tables: Parquet folders, the id list file and JDBC."""
