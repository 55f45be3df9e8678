"""Schema alignment, unions and group totals."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import DataType, IntegralType, NumericType

from flowloom.functions.values import quoted
from flowloom.operators.sizing import look_up, materialize
from flowloom.session import checkpoint


def conform_to_schema(table: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns and cast them to their SQL types, filling missing ones with null."""
    existing_cols = set(table.columns)
    return table.selectExpr(
        *[
            f"CAST({quoted(name) if name in existing_cols else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in column_types.items()
        ]
    )


def union_widened(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows.

    Missing columns are filled with null. Conflicting numeric types are widened, and any other
    type conflict resolves to string; Spark's own union would try to cast the strings to numbers.
    """
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for table in tables:
        for field in table.schema:
            types_by_column[field.name].add(field.dataType)
    column_types = {
        name: _widest_type(types) for name, types in types_by_column.items()
    }
    return reduce(
        DataFrame.union, [conform_to_schema(table, column_types) for table in tables]
    )


def _widest_type(types: set[DataType]) -> str:
    if len(types) == 1:
        return next(iter(types)).simpleString()
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return "bigint"
    if all(isinstance(data_type, NumericType) for data_type in types):
        return "double"
    return "string"


def union_tagged(
    tables: Mapping[str, DataFrame], tag_col: str, *columns: Column | str
) -> DataFrame:
    """Union the given columns of several tables, recording each table's name in ``tag_col``."""
    tagged = [
        table.select(lit(name).alias(tag_col), *columns)
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, tagged)


def name_at(names: Sequence[str]) -> Column:
    """Return the element of ``names`` indexed by the zero-based ``position`` column."""
    return get(lit(list(names)), col("position"))


def explode_endpoints() -> Column:
    """Unpivot each flow into two rows, each with an ``endpoint`` ('src' or 'dst') and its ``ip``."""
    return expr("stack(2, 'src', src_ip, 'dst', dst_ip) AS (endpoint, ip)")


def with_totals(
    table: DataFrame, by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add group sums to each row; ``totals`` maps each output column to the column it sums.

    Uses a join rather than a window so that large groups stay distributed across tasks. The
    ``by`` columns must not be null.
    """
    checkpointed = checkpoint(table)
    sums = checkpointed.groupBy(*by).agg(
        *[F.sum(source).alias(name) for name, source in totals.items()]
    )
    return look_up(checkpointed, materialize(sums), by)
