"""Unsupervised clustering of flows by behaviour."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, spark_partition_id, xxhash64

from flowloom.functions.values import quoted
from flowloom.operators.features import (
    ScalerParams,
    fill_invalid_values,
    fit_scales,
    standardise,
)
from flowloom.operators.sizing import collect_bounded, local_lookup
from flowloom.schema import DEFAULT_SEED, MEASURES
from flowloom.session import checkpoint

# Approximate row limit per k-means task. K-means caches its vectors at several times their
# compressed size on disk, so scan partitions can be far too large for it.
MAX_ROWS_PER_PARTITION = 250_000

_MEAN_SCHEMA = "cluster_id int, prediction int, mean array<double>"


def cluster_by_behaviour(
    flows: DataFrame,
    keys: Sequence[str],
    num_clusters: int = 12,
    measures: Sequence[str] = MEASURES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on the zero-filled, standardised measures.

    Returns each flow's ``keys``, its ``cluster_id`` (contiguous and zero-based) and its
    ``squared_distance`` to the cluster centroid.
    """
    scaler_params = fit_scales(flows, measures)
    if not scaler_params:
        return flows.selectExpr(*keys, "0 AS cluster_id", "0d AS squared_distance")
    # Drop constant features, which do not affect distances.
    measures = list(scaler_params)
    train_df = _build_feature_vectors(
        _repartition_if_oversized(flows.select(*map(quoted, measures))), scaler_params
    )
    model = KMeans(k=num_clusters, maxIter=100, tol=0.02, solver="row", seed=seed).fit(
        train_df
    )
    predictions_df = model.transform(_build_feature_vectors(flows, scaler_params, keys))

    # Recompute the centroids because the model's centres lag its assignments by one iteration.
    axes = range(len(measures))
    centroid_expr = expr(f"array({', '.join(f'avg(point[{i}])' for i in axes)})")
    centroids = collect_bounded(
        predictions_df.groupBy("prediction").agg(centroid_expr),
        "clusters",
        num_clusters,
    )
    indexed_centroids = [
        (cluster_id, *row) for cluster_id, row in enumerate(sorted(centroids))
    ]
    centroids_df = local_lookup(flows.sparkSession, indexed_centroids, _MEAN_SCHEMA)
    squared_distance = " + ".join(f"pow(point[{i}] - mean[{i}], 2)" for i in axes)
    return predictions_df.join(centroids_df, "prediction", "left").selectExpr(
        *keys, "cluster_id", f"{squared_distance} AS squared_distance"
    )


def _build_feature_vectors(
    flows: DataFrame,
    scaler_params: Mapping[str, ScalerParams],
    keys: Sequence[str] = (),
) -> DataFrame:
    return (
        standardise(fill_invalid_values(flows, list(scaler_params)), scaler_params)
        .select(*keys, array(*map(quoted, scaler_params)).alias("point"))
        .withColumn("features", array_to_vector(col("point")))
    )


def _repartition_if_oversized(table: DataFrame) -> DataFrame:
    """Repartition evenly if any partition exceeds ``MAX_ROWS_PER_PARTITION``."""
    partition_sizes_df = table.groupBy(spark_partition_id()).count()
    total_rows, max_partition_size = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if max_partition_size <= MAX_ROWS_PER_PARTITION:
        return table
    repartitioned_df = table.repartition(math.ceil(total_rows / MAX_ROWS_PER_PARTITION))
    # Initial centroids are sampled by position, so sort the nondeterministic shuffle output.
    columns = [quoted(name) for name in table.columns]
    return checkpoint(
        repartitioned_df.sortWithinPartitions(xxhash64(*columns), *columns)
    )
