"""Row indexes and running totals for groups that are too large for one task.

A window processes a whole group in one task. These functions range-partition the rows, compute
within each partition, and add an offset from the group's preceding partitions. The partitioned
data is checkpointed so that both steps see the same partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from flowloom.operators.sizing import (
    SizedTable,
    collect_bounded,
    materialize,
    estimate_row_bytes,
)
from flowloom.session import checkpoint


def add_row_index(table: DataFrame, order_column: str, index_column: str) -> SizedTable:
    """Add a zero-based ``index_column`` ordered by ``order_column``, which must be unique."""
    indexed_groups = add_row_index_by_group(
        table.withColumn("_group", lit("")), "_group", [""], order_column, index_column
    )
    return indexed_groups[""]


def add_row_index_by_group(
    table: DataFrame,
    group_column: str,
    groups: Sequence[str],
    order_column: str,
    index_column: str,
) -> dict[str, SizedTable]:
    """Like :func:`add_row_index`, for each of a few ``groups`` (values of ``group_column``)."""
    partitioned_df = checkpoint(
        table.orderBy(group_column, order_column).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats_df = partitioned_df.groupBy(group_column, "_range").agg(
        F.min("_id").alias("first_id"),
        count("*").alias("rows"),
        F.sum(estimate_row_bytes(table.schema)).alias("size_bytes"),
    )
    partition_stats = sorted(collect_bounded(partition_stats_df, "partitions"))
    indexed_groups = {}
    for group in groups:
        offsets, row_count, size_bytes = {0: 0}, 0, 0
        for partition in partition_stats:
            if partition[group_column] == group:
                offsets[partition["_range"]] = row_count - partition.first_id
                row_count += partition.rows
                size_bytes += partition.size_bytes
        offset_literals = ", ".join(
            f"{offsets.get(partition_id, 0)}L"
            for partition_id in range(max(offsets) + 1)
        )
        group_df = partitioned_df.filter(col(group_column) == group)
        group_df = group_df.withColumn(
            index_column, expr(f"_id + array({offset_literals})[_range]")
        )
        indexed_groups[group] = SizedTable(
            group_df.drop(group_column, "_range", "_id"), row_count, size_bytes
        )
    return indexed_groups


def add_running_totals(
    table: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_so_far`` and ``<column>_total`` for each of the ``value_columns``.

    The first is the group's running total up to and including the current ``order_column`` value;
    the second is its overall total. ``group_columns`` and ``value_columns`` must not contain nulls.
    """
    partitioned_df = checkpoint(
        table.repartitionByRange(*group_columns, order_column).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*group_columns, "_range"]
    group_window = Window.partitionBy(*group_columns)
    offset_exprs = {
        name: F.sum(name).over(group_window.orderBy("_range")) - col(name)
        for name in value_columns
    }
    partition_offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[F.sum(name).alias(name) for name in value_columns])
        .withColumns({f"{name}_so_far": offset_exprs[name] for name in value_columns})
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in value_columns}
        )
        .drop(*value_columns)
    )
    local_running_totals = {
        name: F.sum(name).over(
            Window.partitionBy(*partition_keys).orderBy(order_column)
        )
        for name in value_columns
    }
    return (
        partitioned_df.join(materialize(partition_offsets).for_join(), partition_keys)
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + local_running_totals[name]
                for name in value_columns
            }
        )
        .drop("_range")
    )
