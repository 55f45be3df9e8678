"""Preprocess flows into a feature table.

Step order affects the result: sample, drop constant columns, replace missing and infinite values
with zero, encode the label, and standardise numeric columns. All statistics therefore describe
the sample, a column of 0 and null is retained as zeros, and imputed zeros affect the scaling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType

from flowloom.functions.labels import label_text
from flowloom.functions.values import FLOATING_TYPES, quoted, fill_with_zero
from flowloom.operators.ordering import add_row_index
from flowloom.operators.profiles import (
    find_constant_columns,
    numeric_columns,
    summarise_measures,
)
from flowloom.operators.sampling import sample_exact
from flowloom.operators.sizing import SizedTable, collect_bounded, look_up
from flowloom.schema import DEFAULT_SEED, detect_flow_names
from flowloom.session import checkpoint_as_parquet, run_concurrently

# Above this ratio of mean to standard deviation, doubles lose precision on integer differences.
_PRECISION_LOSS_RATIO = 2**24


class ScalerParams(NamedTuple):
    """Mean and population standard deviation of a zero-filled column after subtracting ``origin``.

    The origin is 0 unless the column holds integers too large to distinguish as doubles.
    """

    mean: float
    std: float
    origin: int = 0


@dataclass(frozen=True)
class FittedPreprocessor:
    """Preprocessing parameters fitted on one DataFrame that can be applied to others.

    Attributes:
        columns: The columns of the feature table, in order.
        dropped: The columns dropped for being constant.
        scales: The scaler parameters for each numeric feature.
        labels: Lookup from ``label_text`` to ``label_code``; None if the label is not encoded.
        label: The name of the label column.
    """

    columns: tuple[str, ...]
    dropped: tuple[str, ...]
    scales: Mapping[str, ScalerParams]
    labels: SizedTable | None
    label: str = "label"

    def apply(self, flows: DataFrame) -> DataFrame:
        """Transform ``flows`` into a feature table. Labels not seen during fitting become null."""
        quoted_columns = [quoted(name) for name in self.columns]
        features = standardise(
            fill_invalid_values(flows.selectExpr(*quoted_columns)), self.scales
        )
        if self.labels is None:
            return features
        return encode_labels(features, self.labels, label=self.label)


def fill_invalid_values(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace missing and infinite values with zero in ``columns`` (all columns by default)."""
    target_columns = table.columns if columns is None else columns
    return table.withColumns(
        {name: expr(fill_with_zero(table.schema[name])) for name in target_columns}
    )


def count_invalid_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add per-row counts of the missing and infinite values :func:`fill_invalid_values` fills."""
    float_columns = [
        name
        for name in columns
        if isinstance(table.schema[name].dataType, FLOATING_TYPES)
    ]
    missing_exprs = [f"int(isnull({quoted(name)}))" for name in columns]
    missing_exprs += [f"int(isnan({quoted(name)}))" for name in float_columns]
    infinite_exprs = [
        f"int(abs({quoted(name)}) <=> double('inf'))" for name in float_columns
    ]
    return table.selectExpr(
        "*",
        f"{' + '.join(missing_exprs) or 0} AS missing_filled",
        f"{' + '.join(infinite_exprs) or 0} AS infinite_replaced",
    )


def _label_as_text(label: str) -> Column:
    return label_text(col(quoted(label)).cast("string"))


def fit_labels(flows: DataFrame, label: str = "label") -> SizedTable:
    """Index the distinct labels from 0 in code point order. A null label is treated as '0'."""
    labels = flows.select(_label_as_text(label).alias("label_text")).distinct()
    return add_row_index(labels, "label_text", "label_code")


def encode_labels(
    flows: DataFrame,
    label_lookup: SizedTable,
    into: str | None = None,
    label: str = "label",
) -> DataFrame:
    """Write each flow's label code to the ``into`` column, overwriting the label by default."""
    keyed_df = flows.withColumn("_text", _label_as_text(label))
    encoded_df = look_up(
        keyed_df,
        label_lookup.renamed(label_text="_text", label_code="_code"),
        ["_text"],
    )
    return encoded_df.withColumn(into or label, col("_code")).drop("_text", "_code")


def scaler_statistics(flows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's zero-filled mean and std, and whether its raw values are constant."""
    return summarise_measures(flows, measures).selectExpr(
        "measure_name",
        "is_constant",
        "row_count",
        "filled_mean AS mean_value",
        "filled_std AS std_value",
    )


def fit_scales(flows: DataFrame, measures: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit scaler parameters for each non-constant measure."""
    stats_rows = (
        collect_bounded(scaler_statistics(flows, measures), "columns")
        if measures
        else []
    )
    non_constant_stats = {
        row.measure_name: row for row in stats_rows if not row.is_constant
    }
    scales = {
        name: ScalerParams(
            non_constant_stats[name].mean_value, non_constant_stats[name].std_value
        )
        for name in measures
        if name in non_constant_stats
    }
    precision_loss_columns = [
        name
        for name, params in scales.items()
        if isinstance(flows.schema[name].dataType, LongType)
        and abs(params.mean) > _PRECISION_LOSS_RATIO * params.std
    ]
    return (
        scales | _fit_min_shifted_scales(flows, precision_loss_columns)
        if precision_loss_columns
        else scales
    )


def _fit_min_shifted_scales(
    flows: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerParams]:
    """Refit integer columns after subtracting their minimum to avoid precision loss."""
    filled_df = fill_invalid_values(flows, columns)
    min_values = dict(
        zip(columns, filled_df.select(*map(F.min, map(quoted, columns))).first())
    )
    shifted_df = filled_df.withColumns(
        {name: col(quoted(name)) - min_values[name] for name in columns}
    )
    return {
        row.measure_name: ScalerParams(
            row.mean_value, row.std_value, min_values[row.measure_name]
        )
        for row in collect_bounded(scaler_statistics(shifted_df, columns), "columns")
    }


def standardise(filled_df: DataFrame, scales: Mapping[str, ScalerParams]) -> DataFrame:
    """Subtract each column's mean and divide by its standard deviation, or by 1 if that is 0."""

    def scale_column(name: str, params: ScalerParams) -> Column:
        value_expr = (
            f"({quoted(name)} - {params.origin}L)" if params.origin else quoted(name)
        )
        # Halving is exact and prevents overflow when subtracting very large values.
        centred_expr = f"{value_expr} * 0.5d - double('{params.mean / 2!r}')"
        return expr(f"({centred_expr}) / double('{(params.std or 1.0) / 2!r}')")

    return filled_df.withColumns(
        {name: scale_column(name, params) for name, params in scales.items()}
    )


def fit_features(
    flows: DataFrame, keep: Sequence[str] = (), label: str | None = None
) -> FittedPreprocessor:
    """Find constant columns, and fit label codes and scalers for the remaining numeric columns.

    The ``keep`` columns, such as keys, are zero-filled but never dropped, scaled or encoded.
    ``label`` defaults to the column named ``label`` or ``Label``.
    """
    label = label or detect_flow_names(flows.columns).label
    measures = numeric_columns(flows, exclude=[*keep, label])
    non_measure_columns = [
        name for name in flows.columns if name not in keep and name not in measures
    ]
    scales, constant_non_measures, label_lookup = run_concurrently(
        flows.sparkSession,
        lambda: fit_scales(flows, measures),
        lambda: find_constant_columns(flows, non_measure_columns),
        lambda: fit_labels(flows, label) if label in non_measure_columns else None,
    )
    dropped_columns = (set(measures) - set(scales)) | set(constant_non_measures)
    return FittedPreprocessor(
        columns=tuple(name for name in flows.columns if name not in dropped_columns),
        dropped=tuple(name for name in flows.columns if name in dropped_columns),
        scales=scales,
        labels=None if label in dropped_columns else label_lookup,
        label=label,
    )


def fit_transform(
    flows: DataFrame,
    *,
    sample_size: int | None = None,
    keys: Sequence[str] = (),
    keep: Sequence[str] = (),
    label: str | None = None,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> tuple[DataFrame, FittedPreprocessor | None]:
    """Return the feature table and fitted preprocessor, or ``(flows, None)`` for empty input.

    Args:
        flows: Any DataFrame; its label is encoded and other numeric columns are scaled.
        sample_size: The exact number of rows to sample; None or 0 keeps all rows.
        keys: Columns that uniquely identify a row. They make sampling cheaper and are retained.
        keep: Additional columns that are never dropped, scaled or encoded.
        label: The label column; defaults to the one named ``label`` or ``Label``.
        seed: The random seed for sampling.
        row_count: The number of input rows, if known.
    """
    sample_df = sample_exact(flows, sample_size, keys, seed=seed, row_count=row_count)
    if sample_df is not flows:
        sample_df = checkpoint_as_parquet(sample_df)
    elif not row_count and flows.isEmpty():
        return flows, None
    preprocessor = fit_features(sample_df, [*keys, *keep], label)
    return preprocessor.apply(sample_df), preprocessor


def preprocess(flows: DataFrame, **options: Any) -> DataFrame:
    """Return only the feature table. See :func:`fit_transform` for the options."""
    return fit_transform(flows, **options)[0]
