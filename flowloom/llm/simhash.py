"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

Covering LSH (Pagh, 2016) has no false negatives: for any two fingerprints within the Hamming
radius, at least one bit mask excludes all their differing bits, so they share that mask's bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from flowloom.functions.values import unique_column_name
from flowloom.llm.batches import Batches, map_texts
from flowloom.llm.columns import quoted_col
from flowloom.llm.staging import stage_table, stage_lookup
from flowloom.operators.sizing import look_up
from flowloom.operators.topology import connected_components

FINGERPRINT_BITS = 64
ALL_BITS = -1

_SHINGLES_PER_STEP = 1 << 16
_BUCKET_KEYS = ["mask", "bucket"]


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates, so ties give 0. A text
    with fewer than ``shingle_words`` words forms one shingle. Null and blank texts hash to 0.
    """
    return map_texts(
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words, seed=seed),
        "long",
    )


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = 256,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``; other columns are not read.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest key in the connected component. Null and blank texts are duplicates of each other.
    Duplicate input rows are preserved. Rows with a null key are matched normally, and a group with
    only null keys has a null ID. Empty input returns no rows. ``max_bucket`` limits the work per
    step and does not affect the result.
    """
    fingerprint = simhash(quoted_col(text), shingle_words).alias("fingerprint")
    doc_fingerprints = stage_table(
        docs.select(quoted_col(key).alias("key"), fingerprint), "fingerprints"
    )
    distinct_fingerprints = stage_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), radius, max_bucket
    )
    components = connected_components(
        edges.selectExpr("string(a) AS a", "string(b) AS b")
    )
    components = components.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS root"
    )
    members = stage_table(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root"),
        "group-members",
    )
    component_ids = stage_lookup(
        members.groupBy("root").agg(F.min("first").alias("id")), "group-ids"
    )
    labels = look_up(members, component_ids, ["root"], "inner").select(
        "fingerprint", "id"
    )
    return look_up(
        doc_fingerprints, stage_lookup(labels, "group-labels"), ["fingerprint"]
    ).select(
        col("key").alias(key),
        "fingerprint",
        coalesce("id", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep one unchanged row from each group found by :func:`group_near_duplicates`.

    The row with the smallest key is kept, nulls last. Ties are broken by a hash of the text, then
    arbitrarily among rows with the same key and text.
    """
    join_key = unique_column_name(docs, "document")
    sort_keys = [quoted_col(key).isNull(), quoted_col(key), xxhash64(quoted_col(text))]
    docs = docs.withColumn(
        join_key, struct(*map(Column.alias, sort_keys, ["keyless", "key", "text"]))
    )
    duplicates = (
        group_near_duplicates(docs, join_key, text, shingle_words, radius)
        .groupBy(join_key, (col(join_key) == col("component_id")).alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    duplicates = stage_lookup(duplicates, "duplicates")
    deduplicated = docs.join(duplicates.for_join(), join_key, "left_anti")
    canonical_duplicates = replace(
        duplicates, table=duplicates.table.filter("is_first")
    )
    if not canonical_duplicates.table.isEmpty():
        canonical_docs = look_up(
            docs, canonical_duplicates, [join_key], "left_semi"
        ).dropDuplicates([join_key])
        deduplicated = deduplicated.unionByName(canonical_docs)
    return deduplicated.drop(join_key)


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build submasks of ``free_bits`` such that any ``radius`` bits are all excluded by some mask.

    The non-zero vectors of GF(2)^(radius + 1) are assigned to the bits round-robin. A vector's mask
    contains the bits whose assigned vector has an odd inner product with it. For any ``radius``
    vectors, some non-zero vector is orthogonal to them all. Unit vectors are assigned first, so no
    mask is empty if there are more than ``radius`` free bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [
        _to_signed_int64(1 << pos)
        for pos in range(FINGERPRINT_BITS)
        if free_bits >> pos & 1
    ]
    assignments = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(bits)
    ]
    masks = {
        sum(bit for bit, assigned in assignments if (assigned & vector).bit_count() % 2)
        for vector in vectors
    }
    return sorted(masks)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all distinct pairs within ``radius``.

    A bucket of up to ``max_bucket`` members yields a spanning forest of its matching pairs. Members
    of a larger bucket differ only outside its mask, so it is split with covering masks over those
    free bits. This misses no pairs and terminates because every split leaves fewer free bits.
    """
    if max_bucket < 2**radius:
        raise ValueError(f"max_bucket must be at least {2**radius} for radius {radius}")
    forests = []
    masks = {0}
    members = fingerprints.withColumn("mask", lit(0).cast("long"))
    while masks:
        members = _split_buckets(members, masks, radius)
        bucket_sizes = members.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
        candidate_buckets = stage_lookup(bucket_sizes, "buckets")
        members = stage_table(
            look_up(members, candidate_buckets, _BUCKET_KEYS, "inner"), "bucket-members"
        )
        is_oversized = col("count") > max_bucket
        buckets = (
            members.filter(~is_oversized)
            .groupBy(*_BUCKET_KEYS)
            .agg(collect_set("fingerprint"))
        )
        forests.append(
            buckets.mapInArrow(
                partial(_build_spanning_forests, radius=radius), "a long, b long"
            )
        )
        members = members.filter(is_oversized)
        masks = {row.mask for row in members.select("mask").distinct().collect()}
    return reduce(DataFrame.union, forests)


def _split_buckets(members: DataFrame, masks: set[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket per refinement of its current mask."""
    map_entries = []
    for mask in masks:
        refined_masks = ", ".join(
            f"{mask | submask}L"
            for submask in build_covering_masks(ALL_BITS & ~mask, radius)
        )
        map_entries.append(f"{mask}L, array({refined_masks})")
    return members.selectExpr(
        "fingerprint", f"explode(map({', '.join(map_entries)})[mask]) AS mask"
    ).withColumn("bucket", expr("fingerprint & mask"))


def _to_signed_int64(value: int) -> int:
    return value - (1 << FINGERPRINT_BITS) if value >> (FINGERPRINT_BITS - 1) else value


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(seed)
        )
        bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
        while chunk := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        majority_bits[row] = bit_votes > 0
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def _build_spanning_forests(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        buckets = (bucket.values.to_numpy() for bucket in batch.columns[-1])
        edges = [
            edge for bucket in buckets for edge in _iter_spanning_edges(bucket, radius)
        ]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _iter_spanning_edges(bucket: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield the (parent, child) edges of a spanning forest over the pairs within ``radius``."""
    unvisited, stack = np.sort(bucket), []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        node = stack.pop()
        is_neighbor = np.bitwise_count((unvisited ^ node).view(np.uint64)) <= radius
        yield from zip(repeat(node), unvisited[is_neighbor])
        stack.extend(unvisited[is_neighbor])
        unvisited = unvisited[~is_neighbor]
