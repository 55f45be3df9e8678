"""Backfill by replaying an existing table through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from flowloom.sources.filesystem import Folder
from flowloom.streaming.sinks import StreamConfig

_MIN_ROWS_PER_FILE = 10_000


def backfill(
    table: DataFrame,
    arrival_col: str,
    folder: str,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    *,
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Deliver a table to ``<folder>/inbox`` in batches and run a streaming job on each.

    Batches are roughly equal in size and ordered by the non-null numeric column ``arrival_col``.
    The job stops after each batch and resumes from ``<folder>/checkpoint``, as it will for any
    data delivered later.
    """
    spark = table.sparkSession
    _stage_batches(table, arrival_col, f"{folder}/staged", num_batches)
    root = Folder(spark, folder)
    config = StreamConfig(f"{folder}/checkpoint", state_partitions=state_partitions)
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    for batch_id in sorted(root.partitions("delivery", "staged"), key=int):
        root.move(f"staged/delivery={batch_id}", f"inbox/{batch_id}")
        start_query(reader.parquet(f"{folder}/inbox"), config).awaitTermination()


def _stage_batches(
    table: DataFrame, arrival_col: str, path: str, num_batches: int
) -> None:
    """Write all batches in one job, with enough files per batch to use every core."""
    quantiles = lit([i / num_batches for i in range(num_batches)])
    row_count, lower_bounds = table.agg(
        count("*"), percentile_approx(arrival_col, quantiles, 100)
    ).collect()[0]
    if not row_count:
        table.write.parquet(f"{path}/delivery=0")
        return
    batch_id = sum(
        ((col(arrival_col) > bound).cast("int") for bound in lower_bounds[1:]), lit(0)
    )
    num_files = num_batches * table.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(_MIN_ROWS_PER_FILE, math.ceil(row_count / num_files))
    writer = table.withColumn("delivery", batch_id).write.partitionBy("delivery")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
