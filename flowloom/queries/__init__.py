"""Predefined jobs that run against a data directory.

Each job takes a SparkSession and the directory containing the :mod:`flowloom.sources.tables`
tables, and returns a DataFrame. Jobs that save a store, table or model also take an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL that the tests compare against.
"""
