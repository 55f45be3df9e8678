"""Reports on the distribution of flow labels, overall and by time, source and service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    when,
)

from flowloom.functions.labels import is_attack, label_text
from flowloom.functions.times import parse_flow_time, truncate_timestamp
from flowloom.operators.reshaping import with_totals


def rank_labels(flows: DataFrame) -> DataFrame:
    """Rank non-null labels by descending flow count. Tied labels share a ``size_rank``.

    Ranks are computed over the distinct counts, at most sqrt(2n) for n flows. That is 23 MB for a
    trillion flows, so they are broadcast, which avoids shuffling all tied labels to one task.
    """
    label_counts = (
        flows.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("flow_count"))
    )
    cumulative_label_count = F.sum("count").over(Window.orderBy(desc("flow_count")))
    ranks = (
        label_counts.groupBy("flow_count")
        .count()
        .select(
            "flow_count", (cumulative_label_count - col("count") + 1).alias("size_rank")
        )
    )
    ranked_labels = label_counts.join(broadcast(ranks), "flow_count")
    return ranked_labels.select("label", "flow_count", "size_rank").orderBy(
        "size_rank", "label"
    )


def count_sources_per_label(enriched_flows: DataFrame) -> DataFrame:
    """Count flows and distinct source IPs per label, as a sanity check that sampled IPs vary."""
    return enriched_flows.groupBy("label", "record_class").agg(
        count("*").alias("flow_count"),
        count_distinct("src_ip").alias("distinct_sources"),
    )


def count_labels_by_hour(flows: DataFrame) -> DataFrame:
    """Count flows per hour and label, excluding null labels and unparseable timestamps."""
    return (
        flows.filter("label IS NOT NULL")
        .withColumn("started_at", parse_flow_time())
        .filter("started_at IS NOT NULL")
        .groupBy(truncate_timestamp("hour", "started_at").alias("hour_start"), "label")
        .agg(count("*").alias("flow_count"))
    )


def summarise_attacks_by_day(flows: DataFrame) -> DataFrame:
    """Summarise each attack label per day: share of daily flows, time range and peak minute."""
    # Benign flows are grouped under a null label and only contribute to the daily total.
    minute_stats = (
        flows.select(
            "source_day",
            when(is_attack(), label_text()).alias("label"),
            when(is_attack(), parse_flow_time()).alias("started_at"),
        )
        .groupBy(
            "source_day",
            "label",
            truncate_timestamp("minute", "started_at").alias("minute"),
        )
        .agg(
            count("*").alias("flows"),
            count("started_at").alias("timed_flows"),
            F.min("started_at").alias("first_time"),
            F.max("started_at").alias("last_time"),
        )
    )
    label_stats = minute_stats.groupBy("source_day", "label").agg(
        F.sum("flows").alias("flow_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        expr("min_by(minute, struct(-timed_flows, minute)) AS peak_minute"),
        F.max("timed_flows").alias("peak_flows"),
    )
    return (
        with_totals(label_stats, ["source_day"], {"day_rows": "flow_count"})
        .filter("label IS NOT NULL")
        .selectExpr(
            "source_day",
            "label",
            "flow_count",
            "flow_count / day_rows AS day_share",
            "first_time",
            "last_time",
            "peak_minute",
            "peak_flows",
        )
    )


def summarise_labels_by_service(flows: DataFrame) -> DataFrame:
    """Return flow, attack and label counts and the top attack per protocol and destination port."""
    return (
        flows.fillna({"protocol": 0, "dst_port": 0})
        .groupBy("protocol", "dst_port", label_text().alias("label"))
        .count()
        .withColumn("attacks", when(is_attack(), col("count")).otherwise(0))
        .groupBy("protocol", "dst_port")
        .agg(
            F.sum("count").alias("flow_count"),
            F.sum("attacks").alias("attack_flows"),
            count("*").alias("label_count"),
            expr(
                "min_by(IF(attacks > 0, label, NULL), struct(-attacks, label)) AS top_attack"
            ),
            F.max("attacks").alias("top_attack_flows"),
        )
    )
