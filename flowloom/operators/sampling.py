"""Exact-size uniform sampling.

Uses bottom-k sampling: hash each row's key and keep the rows with the lowest hashes. Hashes are
uniform, so the cutoff lies in a narrow band that can be estimated in advance. Only that band is
sorted; the cutoff is then applied as a filter, so full rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from flowloom.functions.hashing import keyed_hash
from flowloom.functions.values import quoted
from flowloom.operators.row_keys import ROW_KEY, with_row_key
from flowloom.schema import DEFAULT_SEED
from flowloom.session import checkpoint

_MIN_SAMPLE_HASH = -(2**63)
_MAX_SAMPLE_HASH = 2**63 - 1

# Half-width of the hash band, in standard deviations. The band is widened if it misses the cutoff.
BAND_DEVIATIONS = 6


def check_sample_size(size: int | None) -> None:
    """Reject a negative sample size. Call this before starting a long job to fail fast."""
    if size is not None and size < 0:
        raise ValueError(f"The sample size must not be negative, but is {size}")


def sample_exact(
    table: DataFrame,
    size: int | None,
    keys: Sequence[str] = (),
    *,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement.

    Args:
        table: The DataFrame to sample.
        size: The sample size. All rows are returned if this is None, 0 or at least the row count.
        keys: Non-null columns that uniquely identify a row; generated if omitted. The same keys
            and seed give the same sample regardless of row order or partitioning.
        seed: The seed for the sampling hash.
        row_count: The number of input rows, if known.
    """
    check_sample_size(size)
    if not size:
        return table
    row_count = table.count() if row_count is None else row_count
    if size >= row_count:
        return table
    if not keys:
        keyed = checkpoint(with_row_key(table))
        return sample_exact(keyed, size, ROW_KEY, seed=seed, row_count=row_count).drop(
            *ROW_KEY
        )

    keys = [quoted(key) for key in keys]
    # Rank by hash, using the key as a tiebreaker for hash collisions.
    rank = struct(keyed_hash(seed, "sample", *keys).alias("_ticket"), *keys)
    cutoff = _find_nth_lowest_rank(table.select(rank.alias("rank")), size, row_count)
    return table.filter(rank <= cutoff)


def _find_nth_lowest_rank(ranks: DataFrame, n: int, row_count: int) -> Column:
    """Return the n-th lowest ``rank`` as a literal."""
    sample_hash = col("rank._ticket")
    margin = math.ceil(BAND_DEVIATIONS * (math.sqrt(n) + 1))
    while True:
        low = _estimate_nth_hash(n - margin, row_count)
        high = _estimate_nth_hash(n + margin, row_count)
        counts = ranks.agg(count_if(sample_hash < low), count_if(sample_hash <= high))
        count_below_low, count_up_to_high = counts.collect()[0]
        if count_below_low < n <= count_up_to_high:
            break
        if margin > row_count:
            raise ValueError(f"The table has {count_up_to_high} rows, not {row_count}")
        margin *= 4
    sampled_in_band = (
        ranks.filter(sample_hash.between(low, high))
        .orderBy("rank")
        .limit(n - count_below_low)
    )
    cutoff = sampled_in_band.agg(F.max("rank")).collect()[0][0]
    return struct(*map(lit, cutoff)).cast(ranks.schema["rank"].dataType)


def _estimate_nth_hash(n: int, row_count: int) -> int:
    estimate = _MIN_SAMPLE_HASH + n * 2**64 // row_count
    return max(_MIN_SAMPLE_HASH, min(_MAX_SAMPLE_HASH, estimate))
