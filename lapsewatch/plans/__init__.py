"""End-to-end batch jobs.

Each job takes a Spark session and the directory containing the input tables, and returns its main result as a
DataFrame. Jobs that also write tables accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB SQL reference queries for the corresponding jobs, which
the tests use to compute expected results.
"""
