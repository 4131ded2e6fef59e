"""End-to-end jobs: each reads a data folder and returns a lazy DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``.  Jobs that publish tables write below the
session's shared folder (``spark.checkpoint.dir``) in a fresh folder.
Module-level ``*_SQL`` constants state the same answers in DuckDB SQL over
views of the input tables; the tests compare the two.
"""
