"""Stage intermediate tables in the shared directory so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowloom.operators.sizing import SizedTable, measure_size
from flowloom.session import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_table(table: DataFrame, label: str) -> DataFrame:
    """Materialize a table as compressed Parquet and return a DataFrame that reads it back.

    Upstream shuffle files are not needed after the write, so Spark is configured to clean them up
    immediately. A multi-step job then retains shuffle files for only one step at a time.
    """
    spark = table.sparkSession
    path = scratch_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        table.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(table.schema).parquet(path)


def stage_lookup(table: DataFrame, label: str) -> SizedTable:
    """Stage a table and measure its size so that joins can decide whether to broadcast it."""
    # An Observation would save a job, but in Spark 4.1 it leaves a session unable to run ML models.
    return measure_size(stage_table(table, label))
