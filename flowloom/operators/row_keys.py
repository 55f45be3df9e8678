"""Deterministic surrogate keys for reproducible random draws and sampling on keyless tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from flowloom.functions.values import FLOATING_TYPES, quoted

ROW_KEY = ("row_hash", "copy_no")

# Maximum number of duplicates of one row that a task generates at a time.
COPIES_PER_CHUNK = 50_000


def with_row_key(table: DataFrame) -> DataFrame:
    """Add a composite key of ``row_hash`` and ``copy_no`` to a keyless table.

    Keys depend only on row content. Duplicates are counted and then exploded back into numbered
    copies in chunks, so even billions of duplicates of one row never end up in a single task.
    """
    columns = [quoted(name) for name in table.columns]
    # Cast floating-point columns to strings first, because grouping normalises -0.0 to 0.0.
    float_fields = [
        field for field in table.schema if isinstance(field.dataType, FLOATING_TYPES)
    ]
    string_casts = {
        field.name: col(quoted(field.name)).cast("string") for field in float_fields
    }
    float_casts = {
        field.name: col(quoted(field.name)).cast(field.dataType)
        for field in float_fields
    }
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
    )
    row_counts = (
        table.withColumns(string_casts)
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("row_hash", row_hash)
        .withColumns(float_casts)
    )
    single_chunk = row_counts.filter(f"_copies <= {COPIES_PER_CHUNK}").selectExpr(
        "*", "0L AS _first"
    )
    multi_chunk = (
        row_counts.filter(f"_copies > {COPIES_PER_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK}L)) AS _first"
        )
        .repartition(
            table.sparkSession.sparkContext.defaultParallelism, "row_hash", "_first"
        )
    )
    copy_no = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, _copies) - 1))"
    )
    return single_chunk.union(multi_chunk).selectExpr(
        *columns, "row_hash", f"{copy_no} AS copy_no"
    )
