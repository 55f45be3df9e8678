"""Size checks for broadcasts and driver-side collects, and a salted join for large lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.functions.hashing import row_salt
from flowloom.functions.values import quoted, unique_column_name
from flowloom.session import checkpoint

BROADCAST_LIMIT_KEY = "spark.flowloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Maximum length of a job metadata list (days, files, feeds, columns) collected to the driver.
COLLECT_ROW_LIMIT = 200_000

# Target rows per salt bucket when a shuffle join spreads a hot key across tasks.
ROWS_PER_SALT = 100_000

_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    table: DataFrame
    rows: int
    size_bytes: int

    def renamed(self, **new_names: str) -> SizedTable:
        """Return a copy with the given columns renamed."""
        return SizedTable(
            self.table.withColumnsRenamed(new_names), self.rows, self.size_bytes
        )

    def is_small(self) -> bool:
        """Return whether the table is within the broadcast limit."""
        conf = self.table.sparkSession.conf
        return self.size_bytes <= int(
            conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
        )

    def for_join(self) -> DataFrame:
        """Return the table with a join hint: broadcast if it is small, otherwise sort-merge."""
        return broadcast(self.table) if self.is_small() else self.table.hint("merge")


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a row in bytes, including string and array contents."""
    size_exprs = [
        _value_bytes_sql(quoted(field.name), field.dataType) for field in schema
    ]
    return expr(" + ".join(size_exprs))


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({value})"
    elif isinstance(data_type, ArrayType):
        payload_size = f"size({value}) * {_BYTES_PER_VALUE}"
        if isinstance(data_type.elementType, StringType):
            payload_size += f" + octet_length(array_join({value}, ''))"
    elif isinstance(data_type, StructType) and data_type.fields:
        size_exprs = [
            _value_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
        payload_size = " + ".join(size_exprs)
    else:
        payload_size = "0"
    return f"{_BYTES_PER_VALUE}L + coalesce({payload_size}, 0)"


def measure_size(table: DataFrame) -> SizedTable:
    """Compute the row count and estimated size of an already materialized table."""
    row_count, size_bytes = table.agg(
        count("*"), F.sum(estimate_row_bytes(table.schema))
    ).collect()[0]
    return SizedTable(table, row_count, size_bytes or 0)


def materialize(table: DataFrame) -> SizedTable:
    """Checkpoint a table and measure its size."""
    return measure_size(checkpoint(table))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with too many rows for one task, with their salt bucket counts in ``_shares``."""
    bucket_counts = rows.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS _shares")
    )
    return bucket_counts.where("_shares > 1")


def look_up(
    rows: DataFrame, lookup: SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table of any size, handling skewed join keys.

    A small lookup is broadcast. Otherwise rows are counted per key, each hot key is salted into
    buckets, and its lookup rows are replicated to every bucket.
    """
    keys = list(on)
    if lookup.is_small():
        return rows.join(lookup.for_join(), keys, how)
    salt_col = unique_column_name(rows, "_salt")
    bucket_count_col = unique_column_name(rows, "_shares")
    hot_keys = (
        materialize(find_hot_keys(rows, keys))
        .renamed(_shares=bucket_count_col)
        .for_join()
    )

    def with_bucket_count(table: DataFrame) -> DataFrame:
        return table.join(hot_keys, keys, "left").withColumn(
            bucket_count_col, coalesce(bucket_count_col, lit(1))
        )

    salted = with_bucket_count(rows).withColumn(
        salt_col, row_salt(rows.schema, col(bucket_count_col))
    )
    all_salts = expr(f"explode(sequence(0, {bucket_count_col} - 1))")
    replicated = with_bucket_count(lookup.table).withColumn(salt_col, all_salts)
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(
        salt_col, bucket_count_col
    )


def collect_bounded(
    table: DataFrame, description: str, limit: int = COLLECT_ROW_LIMIT
) -> list[Row]:
    """Collect job metadata to the driver, raising rather than truncating if it exceeds ``limit``."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}, too many for one run"
        )
    return rows


def sized_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> SizedTable:
    """Create a sized table from a few local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    size_bytes = (
        arrow_table.nbytes
        + _BYTES_PER_VALUE * arrow_table.num_rows * arrow_table.num_columns
    )
    return SizedTable(
        spark.createDataFrame(arrow_table, struct_type),
        arrow_table.num_rows,
        size_bytes,
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows using :func:`sized_local_table`."""
    return sized_local_table(spark, rows, schema).table


def local_lookup(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame with a size-based join hint using :func:`sized_local_table`."""
    return sized_local_table(spark, rows, schema).for_join()
