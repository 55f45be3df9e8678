"""Address embeddings learnt from co-occurring peers, ports and protocols.

An address's *profile* holds the square roots of its relative context frequencies. Most embedding
dimensions project that profile onto the top principal components of the most frequent contexts
(Hellinger PCA; Lebret and Collobert, 2014), capturing the host type. The rest form a *sketch*, a
random projection of all contexts, including rare ones, that separates hosts with different peers.
Both are fixed-width sums, even for an address with a billion peers. Unlike MLlib's Word2Vec, this
never holds all addresses or their vectors on one machine.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    sqrt,
    stack,
    transform,
    when,
    xxhash64,
)

from flowloom.functions import kernels
from flowloom.functions.hashing import keyed_hash
from flowloom.operators.reshaping import with_totals
from flowloom.operators.sizing import local_lookup
from flowloom.schema import DEFAULT_SEED
from flowloom.session import checkpoint

DEFAULT_DIMENSIONS = 32
COMMON_CONTEXTS = 512

# Fraction of the dimensions used by the sketch. Its weight is low so that it ranks hosts of the
# same type without blurring the differences between types.
SKETCH_SHARE = 0.2
SKETCH_WEIGHT = 0.15

# The (token, context) pairs generated for each flow.
CONTEXT_PAIRS = (
    ("source", "destination"),
    ("source", "port"),
    ("source", "proto"),
    ("port", "destination"),
    ("proto", "destination"),
)
_SOURCE_CONTEXTS = [context for token, context in CONTEXT_PAIRS if token == "source"]

# When shuffling by source, use at most one task per this many flows.
FLOWS_PER_TASK = 50_000

# Fixed-point scale. Summing sketches as integers makes the result independent of row order.
_SKETCH_SCALE = 2**24


def _tokens(flows: DataFrame) -> DataFrame:
    return flows.selectExpr(
        "'ip:' || nullif(src_ip, '') AS source",
        "'ip:' || nullif(dst_ip, '') AS destination",
        "'port:' || dst_port AS port",
        "'proto:' || protocol AS proto",
    )


def count_context_pairs(flows: DataFrame) -> DataFrame:
    """Count each (``token``, ``context``) pair and compute its fraction of the token's total.

    Null and empty values produce no token.

    Where it is cheaper, flows are partitioned by source, so one task computes a source's pairs and
    total from one shuffled row per flow. Pairs for ports, protocols and the remaining sources are
    distributed across all tasks, since those keys may be too skewed for a single task.
    """
    tokens = _tokens(flows)
    shuffle_by_source, num_partitions = _plan_source_shuffle(tokens)
    partitioned_df = tokens.filter(shuffle_by_source).repartition(
        num_partitions, "source"
    )
    # A flow whose source is nulled out produces only its port and protocol pairs.
    remaining_df = tokens.withColumn("source", when(~shuffle_by_source, col("source")))
    return _count_partitioned_pairs(partitioned_df).unionByName(
        _count_skewed_pairs(remaining_df)
    )


def _plan_source_shuffle(tokens: DataFrame) -> tuple[Column, int]:
    """Return a predicate for the flows to shuffle by source, and the partition count to use.

    The choice affects only performance. Statistics are collected per hash bucket, so their size
    scales with the shuffle partition count rather than the address count. A bucket is excluded if
    it has more flows than distinct pairs (map-side aggregation would shuffle fewer rows) or more
    flows than the mean pair count per bucket (its task would be larger than if shuffled by pair).
    """
    shuffle_partitions = int(
        tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Each flow expands to one row per context, so scale the task count by the same factor.
    num_buckets = len(_SOURCE_CONTEXTS) * shuffle_partitions
    bucket = pmod(F.hash("source"), lit(num_buckets))
    pair_counts = [
        approx_count_distinct(xxhash64("source", name), 0.1)
        for name in _SOURCE_CONTEXTS
    ]
    bucket_stats = (
        tokens.filter("source IS NOT NULL")
        .groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("flows"), sum(pair_counts).alias("pairs"))
        .collect()
    )
    mean_pairs = sum(row.pairs for row in bucket_stats) / num_buckets
    selected_buckets = [
        row for row in bucket_stats if row.flows <= min(row.pairs, mean_pairs)
    ]
    num_partitions = min(
        num_buckets, 1 + sum(row.flows for row in selected_buckets) // FLOWS_PER_TASK
    )
    return (
        isnotnull("source") & bucket.isin([row.bucket for row in selected_buckets]),
        num_partitions,
    )


def _count_partitioned_pairs(tokens: DataFrame) -> DataFrame:
    """Compute source pair counts and relative frequencies for flows partitioned by source.

    A single sort yields both counts and totals; grouping first would add two hash tables.
    """
    stack_expr = (
        f"stack({len(_SOURCE_CONTEXTS)}, {', '.join(_SOURCE_CONTEXTS)}) AS context"
    )
    pairs_df = tokens.selectExpr("source AS token", stack_expr).dropna()
    context_window = Window.partitionBy("token").orderBy("context")
    token_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Duplicates of a pair share a rank, so the last one's occurrence number is the pair count.
    occurrence_number = (
        row_number().over(context_window) - rank().over(context_window) + 1
    )
    return (
        pairs_df.select(
            "*",
            occurrence_number.cast("long").alias("pair_count"),
            count("*").over(token_window).alias("token_count"),
            lead("context").over(context_window).alias("next_context"),
        )
        .filter("next_context IS DISTINCT FROM context")
        .selectExpr(
            *pairs_df.columns, "pair_count", "pair_count / token_count AS token_share"
        )
    )


def _count_skewed_pairs(tokens: DataFrame) -> DataFrame:
    """Compute counts and relative frequencies for all pairs, tolerating skewed tokens."""
    stack_args = ", ".join(name for pair in CONTEXT_PAIRS for name in pair)
    counts_df = (
        tokens.selectExpr(
            f"stack({len(CONTEXT_PAIRS)}, {stack_args}) AS (token, context)"
        )
        .dropna()
        .groupBy("token", "context")
        .agg(count("*").alias("pair_count"))
    )
    return with_totals(counts_df, ["token"], {"token_count": "pair_count"}).selectExpr(
        *counts_df.columns, "pair_count / token_count AS token_share"
    )


def learn_embeddings(
    flows: DataFrame, dimensions: int = DEFAULT_DIMENSIONS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute ``occurrences`` and a unit-length ``embedding`` for every address, however rare.

    Addresses are treated as opaque tokens and labels are not used. Addresses with no usable
    context fall back to the unit vector along the last dimension.
    """
    if not 2 <= dimensions <= COMMON_CONTEXTS:
        raise ValueError(f"An embedding has from 2 to {COMMON_CONTEXTS} dimensions")
    sketch_width = max(1, round(SKETCH_SHARE * dimensions))
    profiles_df = checkpoint(
        _build_context_profiles(_extract_endpoint_contexts(flows, seed), sketch_width)
    )
    directions = _compute_principal_directions(profiles_df)[
        :, : dimensions - sketch_width
    ]
    project = partial(kernels.project_profiles, directions)
    return profiles_df.mapInArrow(
        project, "ip string, occurrences bigint, embedding array<double>"
    )


def _extract_endpoint_contexts(flows: DataFrame, seed: int) -> DataFrame:
    """Return one row per flow endpoint with its ``ip`` and three hashed ``contexts``.

    Contexts are directional: the same port hashes differently for source and destination.
    """
    stack_args = []
    for endpoint in ("source", "destination"):
        context_cols = [
            name
            for pair in CONTEXT_PAIRS
            if endpoint in pair
            for name in pair
            if name != endpoint
        ]
        context_hashes = [
            when(isnotnull(name), keyed_hash(seed, endpoint, name))
            for name in context_cols
        ]
        stack_args += [
            expr(f"substr({endpoint}, length('ip:') + 1)"),
            array(*context_hashes),
        ]
    stacked_endpoints = stack(lit(2), *stack_args).alias("ip", "contexts")
    return _tokens(flows).select(stacked_endpoints).filter("ip IS NOT NULL")


def _build_context_profiles(endpoints_df: DataFrame, sketch_width: int) -> DataFrame:
    """Aggregate each address's context ``total``, top-context counts (``cells``) and ``sketch``."""
    contexts_df = endpoints_df.selectExpr(
        "ip", "posexplode(contexts) AS (position, context)"
    )
    top_contexts = (
        contexts_df.filter("context IS NOT NULL")
        .groupBy("context")
        .count()
        .orderBy(desc("count"), "context")
        .take(COMMON_CONTEXTS)
    )
    vocab_rows = [(row.context, index) for index, row in enumerate(top_contexts)]
    vocab_df = local_lookup(
        contexts_df.sparkSession, vocab_rows, "context bigint, column bigint"
    )

    def sum_random_projection(axis: int) -> Column:
        coefficient = xxhash64("context", lit(axis)) / 2.0**63
        return F.sum((sqrt("count") * coefficient * _SKETCH_SCALE).cast("long"))

    normaliser = sqrt(col("total") * sketch_width) * _SKETCH_SCALE / SKETCH_WEIGHT
    return (
        contexts_df.groupBy("ip", "context")
        .agg(
            count("context").alias("count"),
            expr("count_if(position = 0) AS occurrences"),
        )
        .join(vocab_df, "context", "left")
        .groupBy("ip")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            expr("greatest(sum(count), 1) AS total"),
            expr(
                "collect_list(IF(column IS NULL, NULL, struct(column, count))) AS cells"
            ),
            array(*map(sum_random_projection, range(sketch_width))).alias("sketch"),
        )
        .withColumn("sketch", transform("sketch", lambda value: value / normaliser))
    )


def _compute_principal_directions(profiles_df: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the small profile Gram matrix, by descending eigenvalue."""
    partial_sums_df = profiles_df.select("cells", "total").mapInArrow(
        partial(kernels.profile_products, COMMON_CONTEXTS), "entry bigint, value double"
    )
    entries = (
        partial_sums_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    gram_matrix = np.zeros((COMMON_CONTEXTS, COMMON_CONTEXTS))
    gram_matrix.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    directions = np.linalg.eigh(gram_matrix, UPLO="L").eigenvectors[:, ::-1]
    # Eigenvector signs are arbitrary, so normalise them to keep runs comparable.
    return directions * np.where(directions.sum(axis=0) < 0, -1, 1)
