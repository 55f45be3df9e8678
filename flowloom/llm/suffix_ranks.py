"""Distributed prefix doubling over the suffixes of a corpus.

One row per byte would shuffle 100x the corpus size, so the suffix array is sparse. Every window of
``length`` bytes has an *anchor* (minimizer): the position in its first half whose 8-byte n-gram has
the smallest hash. Identical windows have their anchor at the same offset, so ranking only the
suffixes that start at an anchor, about one in ``length / 4``, still finds every duplicate.

Suffixes are first ranked by their *seed*, their first ``length // 2`` bytes. Each pass then pairs a
suffix's rank with that of the suffix ``jump`` bytes ahead, sorts and reranks the pairs, and sums
the two jumps. A suffix is done once it is unique or is ranked on at least ``length`` bytes.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from flowloom.llm.batches import Batches, iter_chunk_bounds, mark_run_starts
from flowloom.llm.staging import stage_table
from flowloom.operators.sizing import local_lookup

MIN_LENGTH = 16

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_BYTES_PER_STEP = 1 << 20
_SORT_KEY = ["head", "distance", "tail"]

# Each rank encodes its pass number, so ranks from different passes never collide.
_PASS_CODES = 64


def find_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's position and first window. ``text`` needs at least ``length`` bytes."""
    width = length // 2
    num_windows = len(text) - length + 1
    positions, first_windows = [], []
    for base in range(0, num_windows, _BYTES_PER_STEP):
        count = min(_BYTES_PER_STEP, num_windows - base) + width - 1
        ngrams = np.ndarray(count, "<u8", text, base, (1,))
        minima = (ngrams * _HASH_FACTOR) & ~_POSITION_MASK | np.arange(
            count, dtype=np.uint64
        )
        span = 1
        while span < width:
            step = min(span, width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        run_starts = np.flatnonzero(mark_run_starts(minima))
        positions.append((minima[run_starts] & _POSITION_MASK).astype(np.int64) + base)
        first_windows.append(run_starts + base)
    positions = np.concatenate(positions)
    first_windows = np.concatenate(first_windows)
    is_new = mark_run_starts(positions)
    return positions[is_new], first_windows[is_new]


def rank_seeds(texts: DataFrame, length: int) -> DataFrame:
    """Rank the suffixes of numbered binary texts by seed, keeping those with a duplicate seed.

    A suffix begins at ``start`` in text ``text_no``. It is the anchor of ``windows`` windows, the
    first of which begins ``back`` bytes before it. Seeds are compared by a 128-bit hash.
    """
    schema = (
        "text_no long, start int, jump int, back int, windows int, head long, tail long"
    )
    suffixes = texts.select("text_no", "text").mapInArrow(
        partial(_extract_seeds, length=length), schema
    )
    return _rerank(suffixes.withColumn("distance", lit(0)), 0)


def double_prefixes(seeds: DataFrame, length: int) -> DataFrame:
    """Return suffixes that share their first ``covered`` >= ``length`` bytes with another."""
    tied = seeds.select(
        "text_no", "start", "jump", lit(length // 2).alias("covered"), "rank"
    )
    is_finished = col("covered") >= length
    finished = [tied.filter(is_finished)]
    while not (active := tied.filter(~is_finished & (col("jump") > 0))).isEmpty():
        ranked = reduce(DataFrame.unionByName, finished, tied.filter(~is_finished))
        successors = ranked.toDF(
            "text_no", "target", "next_jump", "next_covered", "tail"
        )
        pairs = (
            active.withColumn("target", col("start") + col("jump"))
            .join(successors, ["text_no", "target"])
            .selectExpr(
                "text_no",
                "start",
                "IF(next_jump > 0, jump + next_jump, 0) AS jump",
                "jump + next_covered AS covered",
                "rank AS head",
                "jump AS distance",
                "tail",
            )
        )
        tied = _rerank(pairs, len(finished))
        finished.append(tied.filter(is_finished))
    return reduce(DataFrame.unionByName, finished).select("text_no", "start", "covered")


def _rerank(pairs: DataFrame, pass_number: int) -> DataFrame:
    """Sort suffixes by key and keep the ties, giving each run the rank of its first row.

    The sort includes the position, so a skewed key is spread over many partitions. The first and
    last row of each partition keep their key, which is used to merge runs that span partitions.
    """
    payload_columns = [name for name in pairs.columns if name not in _SORT_KEY]
    ordered = pairs.orderBy(*_SORT_KEY, "text_no", "start").withColumns(
        {
            "rank": monotonically_increasing_id() * _PASS_CODES + pass_number,
            "tied": lit(False),
        }
    )
    runs = stage_table(
        ordered.mapInArrow(_rank_tied_runs, ordered.schema.toNullable()), "suffix-ranks"
    )

    boundary_rows = sorted(
        runs.filter("head IS NOT NULL").select(*_SORT_KEY, "rank").collect()
    )
    merged_ranks = {}
    for _, run in groupby(boundary_rows, itemgetter(*_SORT_KEY)):
        if len(ranks := {row.rank for row in run}) > 1:
            merged_ranks |= dict.fromkeys(ranks, min(ranks))
    if not merged_ranks:
        return runs.filter("tied").select(*payload_columns, "rank")
    rank_lookup = local_lookup(
        pairs.sparkSession, merged_ranks.items(), "rank long, first long"
    )
    return (
        runs.join(rank_lookup, "rank", "left")
        .filter("tied OR first IS NOT NULL")
        .select(*payload_columns, coalesce("first", "rank").alias("rank"))
    )


def _rank_tied_runs(batches: Batches) -> Batches:
    """Rank a sorted partition, carrying over each batch's last row to find ties across batches."""
    pending, is_first = None, True
    for batch in batches:
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            rows = {
                name: np.append(pending[name], values) for name, values in rows.items()
            }
        is_run_start = mark_run_starts(*(rows[name] for name in _SORT_KEY))
        run_ids = np.cumsum(is_run_start) - 1
        rows["rank"] = rows["rank"][is_run_start][run_ids]
        rows["tied"] = rows["tied"] | (np.bincount(run_ids)[run_ids] > 1)
        tied_idx = np.flatnonzero(rows["tied"][:-1])
        if is_first and len(run_ids) > 1:
            yield pa.record_batch({name: values[:1] for name, values in rows.items()})
            tied_idx, is_first = tied_idx[tied_idx > 0], False
        null_keys = {
            name: pa.nulls(len(tied_idx), batch[name].type) for name in _SORT_KEY
        }
        yield pa.record_batch(
            {name: values[tied_idx] for name, values in rows.items()} | null_keys
        )
        pending = {name: values[-1:] for name, values in rows.items()}
    if pending:
        yield pa.record_batch(pending)


def _extract_seeds(batches: Batches, length: int) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_chunk_bounds(sizes, _BYTES_PER_STEP):
            text_seeds = [
                _extract_text_seeds(**row, length=length)
                for row in batch[start:end].to_pylist()
            ]
            yield pa.record_batch(
                {
                    name: np.concatenate([seeds[name] for seeds in text_seeds])
                    for name in text_seeds[0]
                }
            )


def _extract_text_seeds(
    text_no: int, text: bytes, length: int
) -> dict[str, np.ndarray]:
    width = length // 2
    positions, first_windows = find_anchors(text, length)
    digests = b"".join(
        [xxhash.xxh3_128_digest(text[pos : pos + width]) for pos in positions.tolist()]
    )
    hash_halves = np.frombuffer(digests, np.int64)
    # Periodic text has anchors close together; skipping those keeps the number of passes low.
    farthest_idx = np.searchsorted(positions, positions + width // 3 + 1, "right") - 1
    next_idx = np.maximum(farthest_idx, np.arange(len(positions)) + 1).clip(
        max=len(positions) - 1
    )
    return {
        "text_no": np.full(len(positions), text_no),
        "start": positions.astype(np.int32),
        "jump": (positions[next_idx] - positions).astype(np.int32),
        "back": (positions - first_windows).astype(np.int32),
        "windows": np.diff(first_windows, append=len(text) - length + 1).astype(
            np.int32
        ),
        "head": hash_halves[::2],
        "tail": hash_halves[1::2],
    }
