"""Detect benchmark contamination in documents using approximate matching.

Texts are compared as sequences of lowercase words, ignoring punctuation. A document matches an item
if it contains a span within a few word insertions, deletions and substitutions of the whole item.

1. Bucket items by length and slide a window of each bucket's size over every document. Prune
   windows that share too few bigrams and trigrams with the benchmark to match any item. This
   prefilter introduces no false negatives.
2. Embed and hash the windows (see :mod:`flowloom.llm.cgk`) into enough tables to reach the target
   recall, and look them up in an index of each item's first and last windows.
3. Verify each candidate item against the text around the window using exact edit distance, so
   there are no false positives. Exact matches are always found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    xxhash64,
)

from flowloom.functions.values import unique_column_name
from flowloom.llm.batches import (
    expand_counts,
    map_texts,
    iter_chunk_bounds,
    mark_run_starts,
)
from flowloom.llm.cgk import RandomWalks, infix_distances, calibrate_walks
from flowloom.llm.columns import content_key, quoted_col
from flowloom.llm.staging import stage_table, stage_lookup
from flowloom.operators.sizing import look_up

MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"

_NGRAM_HASH_BITS = 24
_NGRAM_HASH_FACTOR = np.uint32(0x9E3779B1)
_CELLS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a benchmark item in a document.

    The maximum edit distance is ``edit_share`` times the item's word count, rounded down. Matches
    at that distance are found with probability ``recall``, and closer ones with higher probability.
    Items with fewer than ``min_words`` words are too short to indicate leakage and never match.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share <= 0.3 and 0 < self.recall < 1 and self.min_words >= 3
        ):
            raise ValueError(
                "Use an edit share up to 0.3, a recall below 1 and 3 or more words"
            )

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each item length."""
        return np.floor(word_counts * self.edit_share + 1e-9).astype(np.int64)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    output_col: str = "benchmark_items",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``output_col`` with each matched item's ``item_id`` and minimum ``edits``, sorted by ID.

    ``benchmark`` must have the columns ``item_id`` (an integer) and ``text``. It is sent to the
    executors in blocks of about ``block_bytes``, each requiring one scan of the documents. If it
    fits in a single block, the documents are not shuffled.

    Null and empty texts never match. Benchmark rows are deduplicated, and a null item ID is
    reported as null. Each document row is matched independently on its full text, so duplicate
    rows and other columns are preserved. An existing ``output_col`` is overwritten. An empty
    benchmark produces no matches.
    """
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    items = stage_lookup(items.filter("text IS NOT NULL").distinct(), "benchmark")
    num_blocks = max(1, math.ceil(items.size_bytes / block_bytes))

    def search_block(block_id: int) -> Column:
        block_df = items.table.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        return map_texts(
            quoted_col(text_col),
            ItemIndex(block_df.toArrow(), rule).search,
            MATCHES_TYPE,
        )

    if num_blocks == 1:
        return docs.withColumn(output_col, sort_array(search_block(0)))

    join_key, matches_col = (
        unique_column_name(docs, name) for name in ("text_key", "found")
    )
    keyed_df = docs.withColumn(join_key, content_key(quoted_col(text_col)))
    block_matches = [
        stage_table(
            keyed_df.select(
                join_key, explode(search_block(block_id)).alias(matches_col)
            ).distinct(),
            "leaks",
        )
        for block_id in range(num_blocks)
    ]
    matches_df = (
        reduce(DataFrame.union, block_matches)
        .groupBy(join_key)
        .agg(collect_list(matches_col).alias(matches_col))
    )
    return (
        look_up(keyed_df, stage_lookup(matches_df, "leaks"), [join_key])
        .withColumn(
            output_col, coalesce(sort_array(matches_col), array().cast(MATCHES_TYPE))
        )
        .drop(join_key, matches_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_items` and return the rest unchanged."""
    matches_col = unique_column_name(docs, "benchmark_items")
    annotated_df = find_benchmark_items(docs, benchmark, rule, text_col, matches_col)
    return annotated_df.filter(F.size(matches_col) == 0).drop(matches_col)


@dataclass(frozen=True)
class EncodedTexts:
    """Texts stored as a flat array of token IDs with per-text offsets. ID 0 is out of vocabulary."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def number(cls, words: pa.ListArray, vocabulary: pa.Array) -> EncodedTexts:
        """Encode lists of words as 1-based vocabulary indices."""
        vocab_indices = pc.index_in(words.flatten(), value_set=vocabulary).fill_null(-1)
        return cls(
            (vocab_indices.to_numpy() + 1).astype(np.uint32), words.offsets.to_numpy()
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return one row of ``size`` tokens per window, zero-padded outside its text's bounds."""
        positions = starts[:, None] + np.arange(size)
        in_bounds = (positions >= self.offsets[text_indices, None]) & (
            positions < self.offsets[text_indices + 1, None]
        )
        return self.symbols.take(positions, mode="clip") * in_bounds

    def grams(self) -> Iterator[np.ndarray]:
        """Yield bigram, then trigram hashes per position; 0 if the n-gram runs past its text."""
        hashes = self.symbols * _NGRAM_HASH_FACTOR
        for shift in (1, 2):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(self.symbols, -shift)
            ) * _NGRAM_HASH_FACTOR
            buckets = (hashes >> (32 - _NGRAM_HASH_BITS)) + 1
            buckets[
                (self.offsets[1:, None] - np.arange(1, shift + 1)) % len(buckets)
            ] = 0
            yield buckets


@dataclass(frozen=True)
class LengthBucket:
    """Hash tables for items whose length rounds down to ``size`` words."""

    size: int
    edits: int
    walks: RandomWalks
    keys: np.ndarray
    items: np.ndarray
    shifts: np.ndarray

    def may_match(
        self,
        bigram_cumsum: np.ndarray,
        trigram_cumsum: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of windows with enough benchmark n-grams, given cumulative hit counts.

        Each edit affects at most two bigrams and three trigrams in a window.
        """
        has_enough_bigrams = (
            bigram_cumsum[ends - 1] - bigram_cumsum[starts]
            >= self.size - 1 - 2 * self.edits
        )
        trigram_hits = (
            trigram_cumsum[np.maximum(ends - 2, starts)] - trigram_cumsum[starts]
        )
        return has_enough_bigrams & (trigram_hits >= self.size - 2 - 3 * self.edits)

    def look_up(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of all (window, table entry) pairs sharing a hash key, in bounded chunks."""
        keys = self.walks.keys(windows).ravel()
        entry_starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(entry_starts, mode="clip") == keys)
        entry_counts = (
            np.searchsorted(self.keys, keys[hits], "right") - entry_starts[hits]
        )
        for start, end in iter_chunk_bounds(entry_counts, _CELLS_PER_STEP):
            hit_indices, entry_offsets = expand_counts(entry_counts[start:end])
            yield hits[start + hit_indices] % len(windows), entry_starts[
                hits[start + hit_indices]
            ] + entry_offsets


class ItemIndex:
    """Index for matching one block of benchmark items against batches of texts."""

    def __init__(self, items: pa.Table, rule: MatchRule) -> None:
        words = split_words(items["text"].combine_chunks())
        has_min_words = pc.greater_equal(pc.list_value_length(words), rule.min_words)
        words = words.filter(has_min_words)
        self.rule = rule
        self.ids = items["item_id"].combine_chunks().filter(has_min_words)
        self.vocabulary = pc.unique(words.flatten())
        self.words = EncodedTexts.number(words, self.vocabulary)
        self.lengths = np.diff(self.words.offsets)
        sizes = _window_sizes(self.lengths)
        self.classes = [
            self._index(n, np.flatnonzero(sizes == n)) for n in np.unique(sizes)
        ]
        self.known_grams = (
            [_build_bitset(hashes) for hashes in self.words.grams()]
            if len(words)
            else []
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching items and their minimum edit distances for each text."""
        encoded = EncodedTexts.number(split_words(texts), self.vocabulary)
        all_matches = np.hstack([np.empty((3, 0), np.int64), *self._matches(encoded)])
        text_indices, item_indices, edits = all_matches[
            :, np.lexsort(all_matches[::-1])
        ]
        is_best = mark_run_starts(text_indices, item_indices)
        matches = pa.StructArray.from_arrays(
            [self.ids.take(item_indices[is_best]), edits[is_best].astype(np.int32)],
            ["item_id", "edits"],
        )
        offsets = np.searchsorted(text_indices[is_best], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), matches)

    def _index(self, size: int, bucket_items: np.ndarray) -> LengthBucket:
        max_edits = self.rule.allowed_edits(self.lengths[bucket_items]).max()
        walks = calibrate_walks(size, max_edits, self.rule.recall, self.rule.seed)
        longer_items = bucket_items[self.lengths[bucket_items] > size]
        item_indices = np.concatenate([bucket_items, longer_items]).astype(np.int32)
        shifts = np.concatenate(
            [0 * bucket_items, self.lengths[longer_items] - size]
        ).astype(np.int32)
        windows = self.words.windows(
            item_indices, self.words.offsets[item_indices] + shifts, size
        )
        keys = np.hstack(
            list(map(walks.keys, _chunk_rows(windows, size * len(walks.coins))))
        ).ravel()
        order = np.argsort(keys)
        entries = order % len(item_indices)
        return LengthBucket(
            size, max_edits, walks, keys[order], item_indices[entries], shifts[entries]
        )

    def _matches(self, encoded: EncodedTexts) -> Iterator[np.ndarray]:
        """Yield arrays with one (text index, item index, edits) column per verified match."""
        if not (self.classes and len(encoded.symbols)):
            return
        max_window_size = self.classes[-1].size
        bigram_cumsum, trigram_cumsum = (
            np.cumsum(
                np.pad(_has_bits(bitset, hashes), (1, max_window_size)), dtype=np.int32
            )
            for bitset, hashes in zip(self.known_grams, encoded.grams())
        )
        num_tokens = len(encoded.symbols)
        for bucket in self.classes:
            # The first pass ignores text boundaries, which is safe as it only admits extra windows.
            bigram_hits = (
                bigram_cumsum[bucket.size - 1 :][:num_tokens]
                - bigram_cumsum[:num_tokens]
            )
            starts = np.flatnonzero(bigram_hits >= bucket.size - 1 - 2 * bucket.edits)
            ends = np.minimum(
                starts + bucket.size, encoded.offsets[encoded.owners(starts) + 1]
            )
            starts = starts[
                bucket.may_match(bigram_cumsum, trigram_cumsum, starts, ends)
            ]
            for candidates in self._candidates(encoded, bucket, starts):
                yield from self._verify(encoded, candidates)

    @staticmethod
    def _candidates(
        encoded: EncodedTexts, bucket: LengthBucket, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of distinct (text index, item index, expected start position) columns."""
        for chunk in _chunk_rows(starts, bucket.size * len(bucket.walks.coins)):
            text_indices = encoded.owners(chunk)
            for window_indices, entries in bucket.look_up(
                encoded.windows(text_indices, chunk, bucket.size)
            ):
                item_starts = chunk[window_indices] - bucket.shifts[entries]
                candidates = np.stack(
                    [text_indices[window_indices], bucket.items[entries], item_starts]
                )
                candidates = candidates[:, np.lexsort(candidates)]
                yield candidates[:, mark_run_starts(*candidates)]

    def _verify(
        self, encoded: EncodedTexts, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        lengths = self.lengths[candidates[1]]
        for length in np.unique(lengths):
            max_edits = self.rule.allowed_edits(length)
            for chunk in _chunk_rows(np.flatnonzero(lengths == length), length):
                text_indices, item_indices, starts = candidates[:, chunk]
                edits = infix_distances(
                    self.words.windows(
                        item_indices, self.words.offsets[item_indices], length
                    ),
                    encoded.windows(
                        text_indices, starts - max_edits, length + 2 * max_edits
                    ),
                )
                yield np.stack([text_indices, item_indices, edits])[
                    :, edits <= max_edits
                ]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenise into lowercase alphanumeric words. Each Chinese or Japanese character is one word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Round lengths down to four significant bits, reducing each by less than an eighth."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - 4, 0)
    return lengths >> dropped_bits << dropped_bits


def _chunk_rows(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _CELLS_PER_STEP // int(width))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _build_bitset(hashes: np.ndarray) -> np.ndarray:
    present = np.zeros((1 << _NGRAM_HASH_BITS) + 1, bool)
    present[hashes[hashes > 0]] = True
    return np.packbits(present, bitorder="little")


def _has_bits(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitset[hashes >> 3] >> (hashes & 7).astype(np.uint8)) & 1
