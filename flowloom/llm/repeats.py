"""Exact substring deduplication: remove every repeated passage in a corpus at byte granularity.

Prefix doubling (see :mod:`flowloom.llm.suffix_ranks`) finds the core of each repeat. Repeats
rarely start or end at a ranked suffix, so their exact boundaries are then found by comparing the
bytes around suffixes that share a seed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from flowloom.functions.values import unique_column_name
from flowloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    expand_counts,
    iter_chunk_bounds,
    mark_run_starts,
)
from flowloom.llm.columns import content_key, text_or_empty
from flowloom.llm.staging import stage_table, stage_lookup
from flowloom.llm.suffix_ranks import MIN_LENGTH, double_prefixes, rank_seeds
from flowloom.operators.sizing import SizedTable, look_up

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_WINDOW_BYTES_PER_STEP = 32 << 20


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Remove all bytes covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    Adds ``removed_spans``, the maximal removed ranges as ``start`` and ``stop`` byte offsets, and
    ``kept_bytes``, the remaining content. The latter is binary because a span boundary may split a
    multi-byte character. Existing columns with these names are replaced; all others pass through
    without being read.

    Every occurrence is removed, within or across texts, including overlapping ones. A match never
    crosses a text boundary. Null text is treated as empty, texts shorter than ``length`` are
    unchanged, and duplicate rows count as repeats of each other. Texts are never truncated. Empty
    input returns no rows.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"Repeats must be at least {MIN_LENGTH} bytes long")
    content = text_or_empty(text).cast("binary")
    texts = docs.select(content.alias("text")).filter(F.length("text") >= length)
    join_key, spans_col = (
        unique_column_name(docs, name) for name in ("text_key", "spans")
    )
    span_lookup = _find_repeated_spans(texts, length).renamed(
        text_key=join_key, spans=spans_col
    )
    spans = coalesce(spans_col, array().cast(SPANS_TYPE))
    return (
        look_up(
            docs.withColumn(join_key, content_key(content)), span_lookup, [join_key]
        )
        .withColumns(
            {
                "removed_spans": spans,
                "kept_bytes": arrow_udf(_remove_spans, "binary")(content, spans),
            }
        )
        .drop(join_key, spans_col)
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> SizedTable:
    """Return the ``text_key`` and ``spans`` of each distinct text that contains a repeat."""
    distinct_texts = texts.groupBy("text").agg(F.count("*").alias("copies"))
    metadata_cols = {
        "text_no": monotonically_increasing_id(),
        "text_key": content_key(col("text")),
        "size": F.length("text"),
    }
    texts = stage_table(distinct_texts.withColumns(metadata_cols), "distinct-texts")
    seeds = rank_seeds(texts, length)
    prefix_spans = double_prefixes(seeds, length).selectExpr(
        "text_no", "start", "start + covered AS stop"
    )
    full_text_spans = texts.filter("copies > 1").selectExpr(
        "text_no", "0 AS start", "size AS stop"
    )
    core_spans = stage_table(
        _merge_ranges(prefix_spans.union(full_text_spans)), "repeat-bodies"
    )
    boundary_spans = _compare_windows(
        _find_boundary_suffixes(seeds, core_spans, length), texts, length
    )
    spans = (
        _merge_ranges(core_spans.union(boundary_spans))
        .groupBy("text_no")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )
    return stage_lookup(
        spans.join(texts, "text_no").select("text_key", "spans"), "repeat-spans"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each text."""
    window_spec = Window.partitionBy("text_no").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("text_no", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _find_boundary_suffixes(
    seeds: DataFrame, core_spans: DataFrame, length: int
) -> DataFrame:
    """Return suffixes with a window extending beyond the core spans, plus all sharing their seed."""
    extents = seeds.selectExpr(
        "text_no",
        "start - back AS start",
        f"start - back + windows + {length - 1} AS end",
        "rank",
    )
    max_stop = F.max("stop").over(Window.partitionBy("text_no").orderBy("start"))
    unresolved_ranks = (
        extents.unionByName(core_spans, allowMissingColumns=True)
        .withColumn("reached", coalesce(max_stop, lit(0)))
        .filter("end > reached")
        .select("rank")
        .distinct()
    )
    return look_up(
        seeds, stage_lookup(unresolved_ranks, "unsettled-seeds"), ["rank"], "left_semi"
    )


def _compare_windows(suffixes: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Return ranges that cover exactly the duplicate windows of the given suffixes.

    Suffixes are sorted by rank and compared in bounded chunks. If a rank spans several chunks, as
    very frequent ones do, each chunk emits a digest per distinct window for cross-chunk matching.
    """
    anchor = struct("start", "back", "windows", "rank")
    anchors_by_text = suffixes.groupBy("text_no").agg(
        collect_list(anchor).alias("anchors")
    )
    seed_contexts = anchors_by_text.join(
        texts.select("text_no", "text"), "text_no"
    ).mapInArrow(
        partial(_extract_seed_context, length=length),
        "text_no long, start int, back int, windows int, rank long, flanks binary",
    )
    chunk_results = (
        stage_table(seed_contexts, "flanks")
        .orderBy("rank", "text_no", "start")
        .mapInArrow(
            partial(_find_duplicate_windows, length=length),
            "text_no long, start int, stop int, digest binary",
        )
    )
    chunk_results = stage_table(chunk_results, "compared-windows")
    cross_chunk_matches = (
        chunk_results.filter("digest IS NOT NULL")
        .withColumn("steps", F.count("*").over(Window.partitionBy("digest")))
        .filter("steps > 1")
    )
    return (
        chunk_results.filter("digest IS NULL")
        .union(cross_chunk_matches.drop("steps"))
        .drop("digest")
    )


def _extract_seed_context(batches: Batches, length: int) -> Batches:
    """Extract the bytes of each suffix's windows, omitting the seed, which the rank identifies."""
    seed_length = length // 2
    for batch in batches:
        for chunk_start, chunk_end in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            chunk = batch[chunk_start:chunk_end]
            texts = chunk["text"].to_pylist()
            parent_indices = pc.list_parent_indices(chunk["anchors"])
            anchors = pa.RecordBatch.from_struct_array(chunk["anchors"].flatten())
            anchor_fields = (
                anchors[name].to_numpy().tolist()
                for name in ("start", "back", "windows")
            )
            contexts = [
                texts[row][start - lookback : start]
                + texts[row][
                    start + seed_length : start - lookback + count + length - 1
                ]
                for row, start, lookback, count in zip(
                    parent_indices.to_numpy().tolist(), *anchor_fields
                )
            ]
            anchors = anchors.add_column(
                0, "text_no", chunk["text_no"].take(parent_indices)
            )
            yield anchors.append_column("flanks", pa.array(contexts, pa.binary()))


def _find_duplicate_windows(batches: Batches, length: int) -> Batches:
    for batch in batches:
        window_bytes = batch["windows"].to_numpy().astype(np.int64) * length
        for chunk_start, chunk_end in iter_chunk_bounds(
            window_bytes, _WINDOW_BYTES_PER_STEP
        ):
            yield from _compare_window_chunk(batch[chunk_start:chunk_end], length)


def _compare_window_chunk(chunk: pa.RecordBatch, length: int) -> Batches:
    text_no, start, lookback, window_counts, rank = (
        chunk[name].to_numpy()
        for name in ("text_no", "start", "back", "windows", "rank")
    )
    suffix_indices, offsets = expand_counts(window_counts)
    window_starts = (start - lookback)[suffix_indices] + offsets

    # Key each window by its seed's rank, the seed's offset in the window, and the remaining bytes.
    context_sizes = pc.binary_length(chunk["flanks"]).to_numpy()
    buffer = np.frombuffer(b"".join(chunk["flanks"].to_pylist()), np.uint8)
    buffer_offsets = (np.cumsum(context_sizes) - context_sizes)[
        suffix_indices
    ] + offsets
    contexts = sliding_window_view(buffer, length - length // 2)[buffer_offsets]
    keys = np.hstack(
        [
            np.column_stack(
                [rank[suffix_indices], lookback[suffix_indices] - offsets]
            ).view(np.uint8),
            contexts,
        ]
    )
    packed_keys = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    codes = pc.dictionary_encode(packed_keys).indices.to_numpy()

    def build_ranges(
        first_indices: np.ndarray, last_indices: np.ndarray, digests: list
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "text_no": text_no[suffix_indices[first_indices]],
                "start": window_starts[first_indices].astype(np.int32),
                "stop": (window_starts[last_indices] + length).astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    # All windows of a suffix overlap, so its first and last duplicate windows define the range.
    duplicates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_run_start = mark_run_starts(suffix_indices[duplicates])
    yield build_ranges(
        duplicates[is_run_start],
        duplicates[np.roll(is_run_start, -1)],
        [None] * int(is_run_start.sum()),
    )

    is_first_occurrence = mark_run_starts(np.maximum.accumulate(codes))
    boundary_indices = np.flatnonzero(
        is_first_occurrence & ((rank == rank[0]) | (rank == rank[-1]))[suffix_indices]
    )
    yield build_ranges(
        boundary_indices,
        boundary_indices,
        list(map(xxhash.xxh3_128_digest, keys[boundary_indices])),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    cleaned_texts = []
    for text, text_spans in zip(
        texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
    ):
        starts = [0, *(span["stop"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(starts, ends))
        )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
