"""Operations on day partitions, the unit in which flows are requested, stored and refreshed."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    least,
    lit,
)

from flowloom.functions.hashing import row_salt
from flowloom.functions.labels import is_attack
from flowloom.operators.reshaping import union_tagged
from flowloom.operators.sizing import collect_bounded
from flowloom.schema import DEFAULT_SAMPLE_SIZE, RECORD_CLASSES

# Approximate bounds on the rows a task writes for one day, regardless of the core count.
MIN_ROWS_PER_WRITER = 10_000
MAX_ROWS_PER_WRITER = 2_000_000


def deduplicate_days(days: Iterable[str] | None) -> list[str]:
    """Deduplicate the requested days, preserving order. Raise if no days are requested."""
    if isinstance(days, str):
        raise TypeError("Pass a list of days, not one text")
    unique_days = list(dict.fromkeys(days or ()))
    if not unique_days:
        raise ValueError("At least one day must be requested")
    return unique_days


def count_rows_per_day(flows: DataFrame) -> DataFrame:
    """Return one row per ``source_day``, with its flow count as ``day_rows``."""
    return flows.groupBy("source_day").agg(count("*").alias("day_rows"))


def collect_day_counts(flows: DataFrame) -> dict[str, int]:
    """Collect the flow count for each day to the driver."""
    return dict(collect_bounded(count_rows_per_day(flows), "days"))


class WritePlan(NamedTuple):
    """The number of write ``tasks``, and the salt bucket count (``shares``) of each large day."""

    tasks: int
    shares: dict[str, int]

    @classmethod
    def of(cls, spark: SparkSession, day_counts: Mapping[str, int]) -> WritePlan:
        """Build a plan that splits each day into salt buckets in proportion to its row count."""
        cores = spark.sparkContext.defaultParallelism
        total_rows = sum(day_counts.values())
        target_rows = min(
            max(total_rows // (4 * cores), MIN_ROWS_PER_WRITER), MAX_ROWS_PER_WRITER
        )
        buckets = {
            day: math.ceil(rows / target_rows)
            for day, rows in day_counts.items()
            if rows > target_rows
        }
        return cls(max(cores, total_rows // target_rows), buckets)

    def of_day(self) -> Column:
        """Return the number of salt buckets for a row's ``source_day``."""
        buckets_by_day = from_json(lit(json.dumps(self.shares)), "map<string, int>")
        return coalesce(buckets_by_day[col("source_day")], lit(1))


def repartition_for_write(
    flows: DataFrame, day_counts: Mapping[str, int], partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition flows for a write that is partitioned by ``partition_columns``.

    Regardless of the input partitioning, a small day produces one file per partition directory and
    a large day is salted across many tasks.
    """
    plan = WritePlan.of(flows.sparkSession, day_counts)
    return flows.repartition(
        plan.tasks, *partition_columns, row_salt(flows.schema, plan.of_day())
    )


def complete_days(store_files: DataFrame) -> DataFrame:
    """Return the days that have committed files listed for both record classes."""
    class_flags = [
        bool_or(col("record_class") == name).alias(name) for name in RECORD_CLASSES
    ]
    days = store_files.groupBy("source_day").agg(*class_flags)
    return days.filter(" AND ".join(RECORD_CLASSES)).select("source_day")


def plan_ingest(
    requests: DataFrame,
    catalog: DataFrame,
    flows: DataFrame,
    stored_flows: DataFrame,
    store_files: DataFrame,
) -> DataFrame:
    """Return the planned ingest action and resulting row count for each requested day."""
    sources = {
        "times_requested": requests,
        "catalogued": catalog,
        "source_rows": flows,
        "stored_rows": stored_flows,
        "listed": store_files,
        "complete": complete_days(store_files),
    }
    days = (
        union_tagged(sources, "seen_in", "source_day")
        .groupBy("source_day")
        .agg(*[expr(f"count_if(seen_in = '{name}') AS {name}") for name in sources])
        .filter("times_requested > 0")
    )
    action = """CASE WHEN complete > 0 THEN 'reuse'
                     WHEN catalogued = 0 THEN 'unknown'
                     WHEN source_rows = 0 THEN 'unavailable'
                     WHEN listed + stored_rows > 0 THEN 'rewrite'
                     ELSE 'write' END"""
    result_rows = """CASE WHEN action = 'reuse' THEN stored_rows
                          WHEN action IN ('rewrite', 'write') THEN source_rows
                          ELSE 0 END AS result_rows"""
    return days.withColumn("action", expr(action)).selectExpr(
        "source_day",
        "times_requested",
        "action",
        "stored_rows",
        "source_rows",
        result_rows,
    )


def summarise_run(
    flows: DataFrame, sample_size: int | None = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Count attack, benign and total rows per day and for the run, plus rows after sampling."""
    day_counts = flows.groupBy("source_day").agg(
        count_if(is_attack()).alias("attack_rows"),
        count_if(~is_attack()).alias("benign_rows"),
        count("*").alias("total_rows"),
    )
    count_columns = ("attack_rows", "benign_rows", "total_rows")
    run_totals = day_counts.selectExpr(
        "'run' AS scope",
        "'' AS source_day",
        *[f"coalesce(sum({n}), 0) AS {n}" for n in count_columns],
    ).withColumn("preprocessed_rows", least("total_rows", lit(sample_size or None)))
    return run_totals.unionByName(
        day_counts.withColumn("scope", lit("day")), allowMissingColumns=True
    )
