"""Queries for the feature table and its individual preprocessing steps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from flowloom.functions.labels import label_text
from flowloom.operators import features, profiles
from flowloom.operators.reshaping import conform_to_schema
from flowloom.operators.sampling import sample_exact
from flowloom.operators.sizing import collect_bounded, local_table
from flowloom.schema import DEFAULT_SAMPLE_SIZE, FLOW_NAMES, MEASURES
from flowloom.session import get_output_folder
from flowloom.sources.feature_files import load_fit, save_fit
from flowloom.sources.tables import read_table

logger = logging.getLogger(__name__)

# The columns of a feature table depend on the data. Jobs conform their output to this fixed
# schema, filling dropped columns with nulls.
FEATURE_TYPES = dict.fromkeys(FLOW_NAMES, "double") | {
    "flow_time": "string",
    "label": "bigint",
}
ID_TYPES = {"flow_id": "bigint", "source_day": "string"}

_CONSTANT_REPORT_SCHEMA = "column_name string, is_dropped boolean, constant_days bigint"


def _half_sample_size(row_count: int) -> int:
    return min(DEFAULT_SAMPLE_SIZE, (row_count + 1) // 2)


def preprocess_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all flows: drop constant columns, zero-fill, encode labels and scale measures."""
    features_df = features.preprocess(
        read_table(spark, data_dir, "flows"), keep=list(ID_TYPES)
    )
    return conform_to_schema(features_df, ID_TYPES | FEATURE_TYPES)


def preprocess_sampled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the sample from :func:`sample_flows_exact`, fitting on the sample only."""
    flows = read_table(spark, data_dir, "flows")
    row_count = flows.count()
    features_df = features.preprocess(
        flows,
        sample_size=_half_sample_size(row_count),
        keys=["flow_id"],
        keep=["source_day"],
        row_count=row_count,
    )
    return conform_to_schema(features_df, ID_TYPES | FEATURE_TYPES)


def scale_new_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the stored days, save the fit and apply it to new flows for consistent features."""
    stored_flows = read_table(spark, data_dir, "stored_flows").select(
        *ID_TYPES, *FLOW_NAMES
    )
    path = get_output_folder(spark, output_dir, "feature-fit")
    save_fit(spark, features.fit_features(stored_flows, keep=list(ID_TYPES)), path)
    features_df = load_fit(spark, path).apply(read_table(spark, data_dir, "flows"))
    return conform_to_schema(features_df, ID_TYPES | FEATURE_TYPES)


def sample_flows_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of half the flows (rounded up), capped at 500,000."""
    flows = read_table(spark, data_dir, "flows")
    row_count = flows.count()
    return sample_exact(
        flows, _half_sample_size(row_count), ["flow_id"], row_count=row_count
    )


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of every flow column except ``flow_id``."""
    flows = read_table(spark, data_dir, "flows")
    return profiles.count_distinct_values(flows, ["source_day", *FLOW_NAMES])


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flows to Parquet without constant columns and return a per-column report.

    ``constant_days`` is the number of days for which a single-day run would drop the column.
    """
    flows = read_table(spark, data_dir, "flows")
    columns = ["source_day", *FLOW_NAMES]
    constant_days_df = (
        profiles.flag_constant_columns(flows, columns, by=["source_day"])
        .groupBy("column_name")
        .agg(count_if("is_constant"))
    )
    constant_days = dict.fromkeys(columns, 0) | dict(
        collect_bounded(constant_days_df, "columns")
    )
    # A column can only be globally constant if, like source_day, it is constant within every day.
    varying_columns = [
        name for name in columns if constant_days[name] < constant_days["source_day"]
    ]
    pruned_flows = profiles.drop_constants(flows, keep=["flow_id", *varying_columns])

    path = get_output_folder(spark, output_dir, "flows-without-constants")
    pruned_flows.write.parquet(path)
    logger.info("Wrote the flows without their constant columns to %s", path)
    report = [
        (name, name not in pruned_flows.columns, day_count)
        for name, day_count in constant_days.items()
    ]
    return local_table(spark, report, _CONSTANT_REPORT_SCHEMA)


def clean_missing_and_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing and infinite values with zero and count the replacements per flow."""
    flows_with_counts = features.count_invalid_values(
        read_table(spark, data_dir, "flows"), FLOW_NAMES
    )
    return features.fill_invalid_values(flows_with_counts, FLOW_NAMES)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flow's label as its index among the distinct labels sorted by code point."""
    flows = read_table(spark, data_dir, "flows")
    encoded_flows = features.encode_labels(
        flows, features.fit_labels(flows), into="label_code"
    )
    return encoded_flows.select(
        "flow_id", label_text().alias("label_text"), "label_code"
    )


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and divisor used to scale each zero-filled measure."""
    statistics = features.scaler_statistics(
        read_table(spark, data_dir, "flows"), MEASURES
    )
    divisor = expr("IF(std_value = 0, 1d, std_value)")
    return statistics.drop("is_constant").withColumn("divisor", divisor)
