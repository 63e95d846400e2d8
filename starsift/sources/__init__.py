"""Readers and writers for Parquet tables, delimited files, the warehouse and scratch space."""
