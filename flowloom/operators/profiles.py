"""Column profiling: missing values, moments, distinct counts and constant columns."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import MapType, NumericType, StructField

from flowloom.functions.values import FLOATING_TYPES, comparable, finite, quoted
from flowloom.operators.reshaping import name_at
from flowloom.operators.sizing import collect_bounded, local_table

# Whole-stage codegen only applies to aggregations with at most 100 buffer fields; wider ones are
# several times slower. A constant check uses 3 per column, and a summary uses the counts below.
_AGG_BUFFERS_PER_SCAN = 96
_AGG_BUFFERS_BY_TYPE = {"exact": 9, "floating": 16}
_CONSTANT_CHECKS_PER_SCAN = 30

# Squaring overflows above 1e154, so columns with magnitudes over _HUGE are scaled down before
# aggregation. In those columns, values under _NEGLIGIBLE are far below the available precision.
_HUGE = "1e140d"
_NEGLIGIBLE = "1e100d"
_HUGE_UNIT = f"{2.0**600!r}d"


def numeric_columns(table: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def describe_columns(
    table: DataFrame,
    column_batches: Sequence[Sequence[str]],
    build_agg_sql: Callable[[StructField], str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the aggregates from ``build_agg_sql``, with one row per group and ``column_name``.

    Each batch of columns is scanned separately; columnar sources read only that batch's columns.
    """

    def aggregate_batch(names: Sequence[str]) -> DataFrame:
        structs = ", ".join(
            f"struct({build_agg_sql(table.schema[name])})" for name in names
        )
        return (
            table.groupBy(*by)
            .agg(expr(f"array({structs}) AS columns"))
            .selectExpr(*by, "posexplode(columns) AS (position, described)")
            .select(*by, name_at(names).alias("column_name"), "described.*")
        )

    return reduce(
        DataFrame.union, [aggregate_batch(names) for names in column_batches if names]
    )


def is_constant_sql(field: StructField) -> str:
    """Build a SQL aggregate that checks whether a column is constant, without a distinct count."""
    value = comparable(field)
    if isinstance(field.dataType, MapType):
        value = f"sort_array(map_entries({value}))"
    return f"(count({value}) = 0 OR count({value}) = count(*) AND min({value}) = max({value}))"


def _measure_aggregates_sql(field: StructField) -> str:
    name, value = quoted(field.name), finite(field)
    nan_count = pos_inf_count = "0L"
    mean = f"avg(double({value}))"
    std = f"stddev_pop({value})"
    if isinstance(field.dataType, FLOATING_TYPES):
        nan_count = f"count_if(isnan({name}))"
        pos_inf_count = f"count_if({name} = double('inf'))"
        needs_scaling = f"greatest(max({value}), -min({value})) > {_HUGE}"
        scaled = f"IF(abs({value}) < {_NEGLIGIBLE}, 0d, {value} / {_HUGE_UNIT})"
        mean = f"IF({needs_scaling}, avg({scaled}) * {_HUGE_UNIT}, {mean})"
        std = f"IF({needs_scaling}, stddev_pop({scaled}) * {_HUGE_UNIT}, {std})"
    return f"""count(*) AS row_count, count({name}) AS present_count, {nan_count} AS nan_count,
               {pos_inf_count} AS plus_infinite_count, count({value}) AS finite_count,
               double(min({value})) AS min_value, double(max({value})) AS max_value,
               min({value}) = max({value}) AS all_equal,
               {mean} AS mean, {std} AS std"""


def _batch_measures_for_scan(
    table: DataFrame, measures: Sequence[str]
) -> list[list[str]]:
    batches, free_buffers = [], 0
    for name in measures:
        is_floating = isinstance(table.schema[name].dataType, FLOATING_TYPES)
        required_buffers = _AGG_BUFFERS_BY_TYPE["floating" if is_floating else "exact"]
        if required_buffers > free_buffers:
            batches.append([])
            free_buffers = _AGG_BUFFERS_PER_SCAN
        batches[-1].append(name)
        free_buffers -= required_buffers
    return batches


def summarise_measures(
    table: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics, with one row per group and ``measure_name``.

    Accepts a batch or streaming DataFrame and requires at least one measure.

    ``null_count``, ``nan_count``, ``infinite_count`` and ``finite_count`` add up to ``row_count``.
    ``min_value``, ``max_value``, ``mean_value`` and ``std_value`` cover the finite values;
    ``filled_mean`` and ``filled_std`` cover all rows, with null and non-finite values filled with
    0. Standard deviations use the population formula and are exactly 0 when all values are equal.
    ``is_constant`` is defined as in :func:`flag_constant_columns`.
    """
    batches = (
        [measures] if table.isStreaming else _batch_measures_for_scan(table, measures)
    )
    stats = describe_columns(table, batches, _measure_aggregates_sql, by).selectExpr(
        "*",
        "row_count - present_count AS null_count",
        "present_count - nan_count - finite_count AS infinite_count",
        "IF(min_value = max_value, min_value, mean) AS mean_value",
        "IF(min_value = max_value, 0d, std) AS std_value",
        "finite_count / nullif(row_count, 0) AS finite_share",
        "(row_count - finite_count) / nullif(row_count, 0) AS filled_share",
    )
    return stats.filter("row_count > 0").selectExpr(
        *by,
        "column_name AS measure_name",
        "row_count",
        "null_count",
        "nan_count",
        "infinite_count",
        "finite_count",
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
        "coalesce(finite_share * mean_value, 0d) AS filled_mean",
        """coalesce(sqrt(finite_share) * hypot(std_value, sqrt(filled_share) * mean_value), 0d)
           AS filled_std""",
        """row_count IN (null_count + nan_count, plus_infinite_count,
                         infinite_count - plus_infinite_count)
           OR (finite_count = row_count AND all_equal) AS is_constant""",
    )


def flag_constant_columns(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Flag columns with at most one distinct value, with one row per group and ``column_name``.

    Null and NaN together count as one value, so a column containing 0 and null is not constant.
    """
    # Scan non-numeric columns separately: a grouped min over strings forces a sort aggregate.
    numeric_cols = [name for name in numeric_columns(table) if name in columns]
    other_cols = [name for name in columns if name not in numeric_cols]
    batches = [*itertools.batched(numeric_cols, _CONSTANT_CHECKS_PER_SCAN), other_cols]
    return describe_columns(
        table, batches, lambda field: f"{is_constant_sql(field)} AS is_constant", by
    )


def find_constant_columns(table: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the given columns that have at most one distinct value across the whole table."""
    if not columns:
        return []
    flags = dict(collect_bounded(flag_constant_columns(table, columns), "columns"))
    return [name for name in columns if flags.get(name, True)]


def drop_constants(table: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop constant columns, which carry no signal for a model, except those in ``keep``."""
    return table.drop(
        *find_constant_columns(
            table, [name for name in table.columns if name not in keep]
        )
    )


def count_distinct_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count of each column; null and NaN together count as one value."""
    # Unpivot into one value column per data type, because casting numbers to strings is slow.
    fields = [table.schema[name] for name in columns]
    types = list(dict.fromkeys(field.dataType for field in fields))
    value_cols = [f"value_{index}" for index in range(len(types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(f"c{index}" if t == field.dataType else "NULL" for t in types),
            ]
        )
        for index, field in enumerate(fields)
    )
    counts = (
        table.selectExpr(*map(comparable, fields))
        .toDF(*[f"c{index}" for index in range(len(fields))])
        .selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (position, {', '.join(value_cols)})"
        )
        .distinct()
        .groupBy("position")
        .count()
    )
    names = local_table(
        table.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return names.join(counts, "position", "left").selectExpr(
        "column_name", "coalesce(count, 0) AS distinct_count"
    )
