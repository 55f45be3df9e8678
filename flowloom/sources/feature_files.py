"""Persistence for feature tables and their fitted preprocessors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.days import collect_day_counts, repartition_for_write
from flowloom.operators.features import FittedPreprocessor, ScalerParams
from flowloom.operators.sizing import measure_size
from flowloom.sources.filesystem import Folder
from flowloom.sources.versions import SnapshotTable

FIT_FOLDER = "_fit"

_FIT_FILE = "fit.json"
_LABEL_SCHEMA = "label_text string, label_code bigint"


def write_features(
    features: DataFrame, target: SnapshotTable, fit: FittedPreprocessor | None = None
) -> str:
    """Publish a feature snapshot, partitioned by ``source_day`` if present, and return its path.

    All earlier snapshots are replaced, because features scaled in different runs are not
    comparable. The fitted preprocessor ``fit``, which holds the label encoding, is saved to the
    ``_fit`` subfolder before the snapshot is published.
    """

    def attach_fit(path: str) -> None:
        if fit is not None:
            save_fit(features.sparkSession, fit, f"{path}/{FIT_FOLDER}")

    if "source_day" not in features.columns or len(features.columns) == 1:
        return target.publish(features, attach=attach_fit)
    days = collect_day_counts(features)
    output_df = repartition_for_write(features, days, ["source_day"])
    return target.publish(
        output_df, folders=["source_day"], folder_values=days, attach=attach_fit
    )


def save_fit(spark: SparkSession, fit: FittedPreprocessor, path: str) -> None:
    """Save a fitted preprocessor to a new folder so it can be applied to later batches."""
    if fit.labels is not None:
        fit.labels.table.write.parquet(f"{path}/labels")
    metadata = {
        "columns": fit.columns,
        "dropped": fit.dropped,
        "scales": {name: params._asdict() for name, params in fit.scales.items()},
        "has_labels": fit.labels is not None,
        "label": fit.label,
    }
    Folder(spark, path).create_json(_FIT_FILE, metadata)


def load_fit(spark: SparkSession, path: str) -> FittedPreprocessor:
    """Load a fitted preprocessor saved by :func:`save_fit`."""
    metadata = Folder(spark, path).read_json(_FIT_FILE)
    labels = None
    if metadata["has_labels"]:
        labels = measure_size(
            spark.read.schema(_LABEL_SCHEMA).parquet(f"{path}/labels")
        )
    return FittedPreprocessor(
        columns=tuple(metadata["columns"]),
        dropped=tuple(metadata["dropped"]),
        scales={
            name: ScalerParams(**params) for name, params in metadata["scales"].items()
        },
        labels=labels,
        label=metadata.get("label", "label"),
    )
