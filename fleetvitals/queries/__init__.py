"""Predefined queries of the form ``query(spark, data_dir)`` over a directory of Parquet tables (see `sources.tables`).

A query that runs a job writes its tables to a new directory under ``spark.checkpoint.dir`` and reads the result back.
Where the result can be expressed in SQL, a DuckDB file of the same name sits next to the query's code and serves as the
reference implementation in tests.
"""
