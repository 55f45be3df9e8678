"""Queries that profile the raw flows, to select days and assess data quality before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators import editions, label_reports, sketches
from flowloom.operators.enrichment import classify
from flowloom.operators.profiles import summarise_measures
from flowloom.schema import FLOW_NAMES, MEASURES
from flowloom.sources.tables import read_table


def _read_editions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flows"), read_table(
        spark, data_dir, "lab_flows"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per raw label, ranked by descending count."""
    return label_reports.rank_labels(read_table(spark, data_dir, "flows"))


def attack_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's attacks and their time ranges."""
    return label_reports.summarise_attacks_by_day(read_table(spark, data_dir, "flows"))


def service_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise labels by protocol and destination port."""
    return label_reports.summarise_labels_by_service(
        read_table(spark, data_dir, "flows")
    )


def measure_profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure's invalid values, range and moments per day.

    Uses the raw values to expose issues that zero-filling would hide.
    """
    summary = summarise_measures(
        read_table(spark, data_dir, "flows"), MEASURES, ["source_day"]
    )
    return summary.drop("row_count", "filled_mean", "filled_std", "is_constant")


def approx_column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flow column's distinct count per day, detecting constant columns exactly."""
    flows = read_table(spark, data_dir, "flows")
    return sketches.estimate_distinct_values(flows, FLOW_NAMES, ["source_day"])


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per class, to show the heavy tails that scaling hides."""
    flows = classify(read_table(spark, data_dir, "flows"))
    return sketches.estimate_quantiles(flows, MEASURES, ["record_class"])


def compare_edition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily label counts between the original and lab editions."""
    return editions.compare_labels(*_read_editions(spark, data_dir))


def match_edition_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two editions, counting matching, relabelled, removed and added flows."""
    return editions.match_flows(*_read_editions(spark, data_dir))


def compare_edition_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between editions for each shared measure and day."""
    return editions.compare_measures(*_read_editions(spark, data_dir))
