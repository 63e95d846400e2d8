"""Entry points that run each job and report against a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The input is never modified: jobs
that write use a fresh scratch folder, so these are also safe dry runs against production tables.
Each ``*_sql`` module holds the DuckDB reference queries for the corresponding PySpark module.
"""
