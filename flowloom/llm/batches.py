"""Arrow and NumPy helpers for processing a text column in bounded chunks inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    Both the JVM and the worker hold several copies of a batch, which by default may take 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size exceeds ``limit`` by at most the size of one row."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``limit`` bytes, replacing nulls with empty strings."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    for start, end in iter_chunk_bounds(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:end]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. Each chunk is valid UTF-8 and has no nulls."""

    @arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return map_chunks(make_valid_utf8(text))


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any key."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each row index ``counts[row]`` times, and number each row's repeats from 0."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
