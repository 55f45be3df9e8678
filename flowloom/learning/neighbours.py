"""Find the k nearest neighbours of each IP address by cosine similarity of embeddings.

A k-d tree, fitted on a bounded sample, partitions the space into regions (the ``district`` column),
and oversized regions are split into shards. Each address first searches its own shard. It then
queries the shards of every region whose bounding box, computed over all its vectors, could contain
a better match. The sample therefore only affects load balancing, and no candidate is missed. Within
a shard, nested cells prune most candidates in the same way.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from flowloom.functions import kernels
from flowloom.operators.sampling import sample_exact
from flowloom.operators.sizing import (
    collect_bounded,
    local_lookup,
    look_up,
    materialize,
)
from flowloom.session import checkpoint

logger = logging.getLogger(__name__)

# Approximate limits on the vectors per shard and the queries that one task runs against a shard.
SHARD_ROWS = 163_840
LANE_ROWS = 131_072

# Target maximum region size. Every cross-shard query copies a vector, so regions are as large as a
# task can hold, unless that would leave cores idle.
DISTRICT_ROWS = 131_072
_SMALL_REGION_ROWS = 4096

# The driver fits the tree on this many sampled vectors per full-size region, up to MAX_SAMPLE.
_SAMPLES_PER_REGION = 256
MAX_SAMPLE = 65_536

_MATCHES_SCHEMA = "ip string, matches array<struct<neighbour: string, similarity: double>>, compared long"
_QUERY_SCHEMA = "ip string, embedding array<double>, to_beat double, shard bigint"


def find_nearest_addresses(
    vectors: DataFrame, k: int = 10, *, tolerance: float = 0.0, stretch: float = 1.0
) -> DataFrame:
    """Return k rows of ``ip``, ``rank``, ``neighbour`` and ``similarity`` for each address.

    The result is exact unless ``tolerance`` or ``stretch`` is given.

    Args:
        vectors: A materialized DataFrame of each ``ip`` and its unit-length ``embedding``.
        k: The number of neighbours.
        tolerance: Accept a neighbour that is up to this much less similar than the true one.
        stretch: Also accept a neighbour up to this many times as far away as the true one. On
            unclustered vectors, the bounds prune little and the search approaches an all-pairs
            comparison. A larger factor then reduces the number of cross-region queries.
    """
    if k < 1 or tolerance < 0 or stretch < 1:
        raise ValueError("k and stretch must be at least 1, and tolerance at least 0")
    candidates, matches = _split_duplicate_vectors(vectors.select("ip", "embedding"), k)
    if candidate_count := candidates.count():
        matches = matches.union(
            _search_neighbours(candidates, candidate_count, k, tolerance, stretch)
        )
    rank_window = Window.partitionBy("ip").orderBy(desc("similarity"), "neighbour")
    return (
        matches.select("ip", inline("matches"))
        .select(
            "ip",
            row_number().over(rank_window).alias("rank"),
            "neighbour",
            "similarity",
        )
        .filter(col("rank") <= k)
    )


def _split_duplicate_vectors(vectors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the search candidates (at most k + 1 per vector) and the excess duplicates' matches.

    Each excess duplicate already has k exact matches and is never needed as a neighbour itself.
    """
    vectors = vectors.withColumn("vector_id", xxhash64("embedding"))
    # Spark applies the row number limit before the shuffle, so hot keys do not cause skew.
    duplicate_groups = (
        vectors.withColumn(
            "n", row_number().over(Window.partitionBy("vector_id").orderBy("ip"))
        )
        .filter(col("n") <= k + 1)
        .groupBy("vector_id")
        .agg(sort_array(collect_list("ip")).alias("crowd"))
        .filter(size("crowd") > k)
    )
    tagged = look_up(vectors, materialize(duplicate_groups), ["vector_id"])
    is_excess = expr("array_contains(crowd, ip) IS FALSE")
    duplicate_ips_sql = f"slice(crowd, 1, {k})"
    exact_matches_sql = f"transform({duplicate_ips_sql}, twin -> struct(twin AS neighbour, 1d AS similarity))"
    return (
        tagged.filter(~is_excess).select("ip", "embedding"),
        tagged.filter(is_excess).selectExpr("ip", f"{exact_matches_sql} AS matches"),
    )


def _fit_region_tree(vectors: DataFrame, row_count: int) -> kernels.KDTree:
    rows_per_core = math.ceil(
        row_count / vectors.sparkSession.sparkContext.defaultParallelism
    )
    region_fraction = (
        min(DISTRICT_ROWS, max(_SMALL_REGION_ROWS, rows_per_core)) / row_count
    )
    sample_size = min(MAX_SAMPLE, math.ceil(_SAMPLES_PER_REGION / region_fraction))
    sample = (
        sample_exact(vectors, sample_size, ["ip"], row_count=row_count)
        .toArrow()
        .sort_by("ip")
    )
    return kernels.KDTree(
        kernels.to_matrix(sample["embedding"]), math.ceil(region_fraction * len(sample))
    )


def _allocate_partition_ids(
    sizes: Mapping[int, int], rows_per_partition: int
) -> dict[int, range]:
    """Assign each group a contiguous range of partition IDs, numbered from 0 across all groups."""
    partition_ids, next_id = {}, 0
    # Spark schedules tasks in partition ID order, so put the largest groups first.
    for group in sorted(sizes, key=lambda group: (-sizes[group], group)):
        partition_ids[group] = range(
            next_id, next_id + math.ceil(sizes[group] / rows_per_partition)
        )
        next_id = partition_ids[group].stop
    return partition_ids


def _with_partition_ranges(
    table: DataFrame, group_col: str, partition_ids: Mapping[int, range]
) -> DataFrame:
    """Add each group's first partition ID and partition count, dropping unlisted groups."""
    ranges = [
        (group_id, ids.start, len(ids)) for group_id, ids in partition_ids.items()
    ]
    schema = f"{group_col} bigint, first_part int, parts int"
    return table.join(local_lookup(table.sparkSession, ranges, schema), group_col)


def _group_by_partition(
    table: DataFrame, partition_col: str, partition_ids: Mapping[int, range]
) -> GroupedData:
    return table.repartitionById(
        sum(map(len, partition_ids.values())), partition_col
    ).groupBy(partition_col)


def _assign_shards(
    vectors: DataFrame, region_tree: kernels.KDTree
) -> tuple[DataFrame, dict[int, range]]:
    """Return the vectors with a ``shard`` column, and the shard IDs of each region.

    Also updates the bounding boxes of ``region_tree`` in place.
    """
    assigned = checkpoint(
        vectors.mapInArrow(
            partial(kernels.assign_districts, region_tree),
            "ip string, embedding array<double>, district bigint",
        )
    )
    axes = range(region_tree.low.shape[1])
    bound_cols = [
        expr(f"array({', '.join(f'{agg}(embedding[{i}])' for i in axes)}) AS {agg}")
        for agg in ("min", "max")
    ]
    extents = assigned.groupBy("district").agg(count("*").alias("rows"), *bound_cols)
    region_stats = collect_bounded(extents, "districts", MAX_SAMPLE)
    region_tree.enclose(
        {row.district: np.array([row.min, row.max]) for row in region_stats}
    )
    shards = _allocate_partition_ids(
        {row.district: row.rows for row in region_stats}, SHARD_ROWS
    )
    sharded = _with_partition_ranges(assigned, "district", shards).selectExpr(
        "ip", "embedding", "first_part + int(pmod(xxhash64(ip), parts)) AS shard"
    )
    return sharded, shards


def _search_neighbours(
    vectors: DataFrame, row_count: int, k: int, tolerance: float, stretch: float
) -> DataFrame:
    region_tree = _fit_region_tree(vectors, row_count)
    sharded, shards = _assign_shards(vectors, region_tree)

    def search_local_shard(shard: pa.Table) -> pa.Table:
        matches = kernels.find_top_k_matches(k, shard, shard).append_column(
            "shard", shard["shard"]
        )
        return matches.append_column("embedding", shard["embedding"])

    no_threshold = lit(-math.inf)
    by_shard = _group_by_partition(
        sharded.withColumn("to_beat", no_threshold), "shard", shards
    )
    local_matches = checkpoint(
        by_shard.applyInArrow(
            search_local_shard, f"{_MATCHES_SCHEMA}, shard int, embedding array<double>"
        )
    )
    threshold = coalesce(get("matches", k - 1).similarity + tolerance, no_threshold)
    queries = local_matches.select(
        "ip", "embedding", threshold.alias("to_beat"), "shard"
    ).mapInArrow(
        partial(kernels.plan_visits, stretch, region_tree, shards), _QUERY_SCHEMA
    )
    matches = local_matches.select("ip", "matches", "compared")
    if query_counts := dict(
        collect_bounded(queries.groupBy("shard").count(), "shards")
    ):
        remote_matches = _visit(
            queries, sharded, _allocate_partition_ids(query_counts, LANE_ROWS), k
        )
        # Collapse the many queries with no matches into one row that sums their comparison counts.
        matched_ip = when(size("matches") > 0, col("ip")).alias("ip")
        matches = matches.union(
            checkpoint(remote_matches.groupBy(matched_ip, "matches").sum("compared"))
        )
    if logger.isEnabledFor(logging.INFO):
        [pair_count] = matches.agg(F.sum("compared")).first()
        logger.info("Compared %d pairs of %d vectors", pair_count, row_count)
    return matches.drop("compared")


def _visit(
    visits: DataFrame, members: DataFrame, lanes: Mapping[int, range], k: int
) -> DataFrame:
    """Run the cross-shard queries, replicating hot shards across several partitions (``lanes``)."""
    queries_df = _with_partition_ranges(visits, "shard", lanes).selectExpr(
        "ip", "embedding", "to_beat", "first_part + pmod(hash(ip), parts) AS lane"
    )
    candidates_df = _with_partition_ranges(members, "shard", lanes).selectExpr(
        "ip",
        "embedding",
        "explode(sequence(first_part, first_part + parts - 1)) AS lane",
    )

    def search_partition(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return (
            kernels.find_top_k_matches(k, queries, candidates)
            if len(queries)
            else pa.table({})
        )

    cogrouped = _group_by_partition(queries_df, "lane", lanes).cogroup(
        _group_by_partition(candidates_df, "lane", lanes)
    )
    return cogrouped.applyInArrow(search_partition, _MATCHES_SCHEMA)
