"""Measure label leakage from IP addresses and ports.

A lab has few hosts with fixed roles, so a model can memorise attacking hosts instead of learning
attack patterns. These metrics quantify that risk and show whether injected addresses remove it.
Each function takes flow DataFrames keyed by ``edition`` name and evaluates them separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, lit, min_by

from flowloom.functions.labels import is_attack
from flowloom.operators.reshaping import name_at, union_tagged

IDENTIFYING_FIELDS = ("src_ip", "dst_ip", "dst_port", "protocol", "src_port")

_NO_FIELD = -1


def compute_label_leakage(
    editions: Mapping[str, DataFrame], fields: Sequence[str] = IDENTIFYING_FIELDS
) -> DataFrame:
    """Measure how well each field predicts the label, for each edition that has the field.

    ``lookup_accuracy`` is the accuracy of predicting each value's most frequent label.
    ``remaining_entropy`` is the label's conditional entropy given the field, and ``label_entropy``
    its unconditional entropy, both in bits. Null is treated as a regular value.
    """

    def unpivot_fields(edition: str, flows: DataFrame) -> DataFrame:
        # An all-null dummy field carries no information, so it yields the baseline label entropy.
        stack_rows = [f"{_NO_FIELD}, string(NULL)"]
        stack_rows += [
            f"{i}, string({name})"
            for i, name in enumerate(fields)
            if name in flows.columns
        ]
        stack_expr = expr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, value)"
        )
        return flows.select(lit(edition).alias("edition"), "label", stack_expr)

    field_stats = (
        reduce(DataFrame.union, [unpivot_fields(*item) for item in editions.items()])
        .groupBy("edition", "position", "value", "label")
        .agg(count("*").alias("n"))
        .groupBy("edition", "position", "value")
        .agg(
            F.sum("n").alias("rows"),
            F.max("n").alias("hits"),
            expr("greatest(0d, sum(n) * log2(sum(n)) - sum(n * log2(n))) AS bits"),
        )
        .groupBy("edition", "position")
        .agg(
            count("*").alias("value_count"),
            expr("sum(hits) / sum(rows) AS lookup_accuracy"),
            expr("sum(bits) / sum(rows) AS entropy"),
        )
    )
    label_entropy = min_by("entropy", "position").over(Window.partitionBy("edition"))
    return (
        field_stats.withColumn("label_entropy", label_entropy)
        .filter(col("position") != _NO_FIELD)
        .select(
            "edition",
            name_at(fields).alias("field_name"),
            "value_count",
            "lookup_accuracy",
            "label_entropy",
            least("entropy", "label_entropy").alias("remaining_entropy"),
        )
    )


def score_memorisation_by_day(editions: Mapping[str, DataFrame]) -> DataFrame:
    """Run a leave-one-day-out evaluation of a detector that only memorises source IPs.

    A flow is flagged if its source has more attack than benign flows on all other days. Those
    counts are the source's totals minus the held-out day's, so one pass covers all days, and each
    window partition holds one row per day regardless of the source's traffic volume.
    """
    source_window = Window.partitionBy("edition", "src_ip")
    return (
        union_tagged(editions, "edition", "source_day", "src_ip", "label")
        .groupBy("edition", "source_day", "src_ip")
        .agg(count("*").alias("flows"), count_if(is_attack()).alias("attacks"))
        .withColumns(
            {
                "other_flows": F.sum("flows").over(source_window) - col("flows"),
                "other_attacks": F.sum("attacks").over(source_window) - col("attacks"),
            }
        )
        .withColumn("seen", expr("src_ip IS NOT NULL AND other_flows > 0"))
        .withColumn("flagged", expr("seen AND 2 * other_attacks > other_flows"))
        .groupBy("edition", "source_day")
        .agg(
            F.sum("flows").alias("flow_count"),
            F.sum("attacks").alias("attack_flows"),
            expr("sum(IF(seen, flows, 0)) AS seen_flows"),
            expr("sum(IF(flagged, attacks, 0)) AS true_alarms"),
            expr("sum(IF(flagged, flows - attacks, 0)) AS false_alarms"),
        )
    )
