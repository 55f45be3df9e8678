"""Compare the original flows with the lab edition, generated by another tool for the same days.

Only days present in both editions are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lower, when

from flowloom.functions.labels import label_text
from flowloom.functions.times import parse_flow_time, truncate_timestamp
from flowloom.functions.values import finite_or_null, quoted
from flowloom.operators.ordering import add_running_totals
from flowloom.operators.reshaping import name_at, union_tagged, with_totals
from flowloom.operators.sizing import look_up, materialize
from flowloom.schema import LAB_MEASURES

FLOW_MATCH_KEYS = ("start_second", "dst_port", "protocol", "flow_duration")


def _edition_count_columns() -> list[Column]:
    return [
        expr(f"count_if(edition = '{name}') AS {name}_rows")
        for name in ("original", "lab")
    ]


def _union_common_days(
    original_df: DataFrame, lab_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the two editions, keeping only the days present in both."""
    editions = {"original": original_df, "lab": lab_df}
    grouped_by_day = union_tagged(editions, "edition", "source_day").groupBy(
        "source_day"
    )
    common_day_counts = grouped_by_day.agg(*_edition_count_columns()).filter(
        "original_rows > 0 AND lab_rows > 0"
    )
    common_days = materialize(common_day_counts.select("source_day"))
    filtered_editions = {
        name: look_up(df, common_days, ["source_day"], "left_semi")
        for name, df in editions.items()
    }
    return union_tagged(filtered_editions, "edition", "source_day", *columns)


def compare_labels(original_df: DataFrame, lab_df: DataFrame) -> DataFrame:
    """Compare the editions' row counts and shares per day and lowercased label."""
    label_counts = (
        _union_common_days(
            original_df, lab_df, label_text(lower("label")).alias("label_key")
        )
        .groupBy("source_day", "label_key")
        .agg(*_edition_count_columns())
    )
    total_columns = {"original_total": "original_rows", "lab_total": "lab_rows"}
    return with_totals(label_counts, ["source_day"], total_columns).selectExpr(
        *label_counts.columns,
        "lab_rows - original_rows AS row_change",
        "original_rows / original_total AS original_share",
        "lab_rows / lab_total AS lab_share",
    )


def match_flows(original_df: DataFrame, lab_df: DataFrame) -> DataFrame:
    """Match flows across the editions and count them per day and match outcome.

    The editions share no ID, so the match key is day, start second, port, protocol and duration.
    Rows are aggregated by key rather than joined, which avoids a many-to-many join explosion
    when a key has many duplicates on both sides.
    """
    combined_df = _union_common_days(
        original_df.withColumn("start_second", parse_flow_time()),
        lab_df.withColumn("start_second", truncate_timestamp("second", "started_at")),
        *FLOW_MATCH_KEYS,
        lower("label").alias("label"),
    )
    key_counts = combined_df.groupBy("source_day", *FLOW_MATCH_KEYS).agg(
        *_edition_count_columns(),
        expr("count(label) != 1 AND min(label) <=> max(label) AS labels_agree"),
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in FLOW_MATCH_KEYS)
    outcome_expr = f"""CASE WHEN {has_null_key} THEN 'unmatchable'
                       WHEN lab_rows = 0 THEN 'only_original'
                       WHEN original_rows = 0 THEN 'only_lab'
                       WHEN original_rows + lab_rows > 2 THEN 'ambiguous'
                       WHEN labels_agree THEN 'same_label'
                       ELSE 'relabelled' END AS outcome"""
    return key_counts.groupBy("source_day", expr(outcome_expr)).agg(
        F.sum("original_rows").alias("original_rows"),
        F.sum("lab_rows").alias("lab_rows"),
    )


def compare_measures(
    original_df: DataFrame, lab_df: DataFrame, measures: Sequence[str] = LAB_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the editions per day and measure.

    Only finite values are included. The distance is null if either edition has none.
    """
    group_columns = ["source_day", "position"]
    value_exprs = ", ".join(
        finite_or_null(f"double({quoted(name)})") for name in measures
    )
    value_counts = (
        _union_common_days(
            original_df,
            lab_df,
            expr(f"posexplode(array({value_exprs})) AS (position, value)"),
        )
        .withColumn("edition", when(isnotnull("value"), col("edition")))
        .groupBy(*group_columns, "value")
        .agg(*_edition_count_columns())
    )
    cdf_diff_expr = """abs(try_divide(original_rows_so_far, original_rows_total)
                 - try_divide(lab_rows_so_far, lab_rows_total))"""
    return (
        add_running_totals(
            value_counts, group_columns, "value", ["original_rows", "lab_rows"]
        )
        .groupBy("source_day", name_at(measures).alias("measure_name"))
        .agg(
            F.sum("original_rows").alias("original_values"),
            F.sum("lab_rows").alias("lab_values"),
            expr(f"max({cdf_diff_expr}) AS ks_distance"),
        )
    )
