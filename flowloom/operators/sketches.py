"""Approximate statistics from fixed-size, mergeable sketches, in one scan with minimal shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)
from pyspark.sql.types import StructField

from flowloom.functions.values import comparable, finite
from flowloom.operators.profiles import describe_columns, is_constant_sql
from flowloom.operators.reshaping import name_at, union_tagged

# 2^14 HyperLogLog registers give a standard error of 0.8%, and near-exact results at low cardinality.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
DEFAULT_PERCENTAGES = (1, 25, 50, 75, 99)

_ADDRESS_SETS = {
    "source": ["src_ip"],
    "destination": ["dst_ip"],
    "pair": ["src_ip", "dst_ip"],
}


def estimate_distinct_values(
    table: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per group, along with an exact ``is_constant`` flag.

    Null and NaN together count as one value.
    """

    def build_agg_sql(field: StructField) -> str:
        # Hash first so that the sketch accepts any data type and counts nulls and empty strings.
        sketch = f"hll_sketch_agg(xxhash64({comparable(field)}), {HLL_PRECISION})"
        return f"""hll_sketch_estimate({sketch}) AS distinct_estimate,
                   {is_constant_sql(field)} AS is_constant"""

    return describe_columns(table, [columns], build_agg_sql, by)


def sketch_addresses(stored_flows: DataFrame) -> DataFrame:
    """Count flows and build HLL sketches of sources, destinations and pairs per day and class."""
    sketches = [
        expr(
            f"""hll_sketch_agg(xxhash64({", ".join(ip_cols)}), {HLL_PRECISION})
                FILTER (WHERE {" AND ".join(f"{ip_col} IS NOT NULL" for ip_col in ip_cols)})"""
        ).alias(f"{name}_sketch")
        for name, ip_cols in _ADDRESS_SETS.items()
    ]
    by_day_and_class = stored_flows.groupBy("source_day", "record_class")
    return by_day_and_class.agg(count("*").alias("flow_count"), *sketches)


def estimate_distinct_addresses(day_sketches: DataFrame) -> DataFrame:
    """Estimate daily and store-wide distinct addresses from :func:`sketch_addresses` output."""
    store_sketches = day_sketches.groupBy(
        lit("").alias("source_day"), "record_class"
    ).agg(
        F.sum("flow_count").alias("flow_count"),
        *[
            hll_union_agg(f"{name}_sketch").alias(f"{name}_sketch")
            for name in _ADDRESS_SETS
        ],
    )
    estimates = [
        hll_sketch_estimate(f"{name}_sketch").alias(f"{name}_estimate")
        for name in _ADDRESS_SETS
    ]
    scopes = {"day": day_sketches, "store": store_sketches}
    return union_tagged(
        scopes, "scope", "source_day", "record_class", "flow_count", *estimates
    )


def estimate_quantiles(
    table: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    percentages: Sequence[int] = DEFAULT_PERCENTAGES,
) -> DataFrame:
    """Estimate quantiles of each measure's finite values per group, without interpolation."""
    probabilities = ", ".join(f"{percentage / 100}d" for percentage in percentages)

    def build_agg_sql(field: StructField) -> str:
        value = f"double({finite(field)})"
        return f"""count({value}) AS value_count,
                   percentile_approx({value}, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"""

    return (
        describe_columns(table, [measures], build_agg_sql, by)
        .selectExpr("*", "posexplode(quantiles) AS (position, quantile_value)")
        .withColumn("pct", get(lit(list(percentages)), "position"))
        .selectExpr(
            *by, "column_name AS measure_name", "pct", "value_count", "quantile_value"
        )
    )


def frequent_addresses(
    editions: Mapping[str, DataFrame], support: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter source and destination addresses in each edition's flows.

    Given n flows with a non-null address at an endpoint, every address in more than
    ``support * n`` flows is reported, and none in fewer than half that many. The count error is
    less than ``support * n / 4``.
    """
    # The sketch error is at most 3.5 n / max_tracked, and at most 2 / support addresses qualify.
    max_candidates = math.ceil(2 / support)
    max_tracked = math.ceil(20 / support)
    endpoints = ("src", "dst")
    summaries = ", ".join(
        f"struct(count({endpoint}_ip) AS n, approx_top_k({endpoint}_ip, {max_candidates + 1}, {max_tracked}) AS top)"
        for endpoint in endpoints
    )
    return (
        union_tagged(editions, "edition", "src_ip", "dst_ip")
        .groupBy("edition")
        .agg(expr(f"array({summaries}) AS ends"))
        .selectExpr("edition", "posexplode(ends) AS (position, summary)")
        .selectExpr("*", "summary.n", "inline(summary.top) AS (ip, flow_estimate)")
        .filter(isnotnull("ip") & (col("flow_estimate") >= 0.75 * support * col("n")))
        .select("edition", name_at(endpoints).alias("endpoint"), "ip", "flow_estimate")
    )
