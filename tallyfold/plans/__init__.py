"""Prebuilt jobs and reports over a directory of statement tables.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql``
module with the DuckDB reference queries that the tests compare its results against.
"""
