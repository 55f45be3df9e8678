"""Build the pools of IP addresses that are assigned to flows.

The *malicious* and *benign* pools come from feeds and manually added addresses. Each day also
has a *mixed* pool: the benign pool followed by that day's random private addresses. Private
addresses are derived from the seed, day and entry number, so they need not be stored or joined.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, explode, isnull, lit

from flowloom.functions.addresses import generate_private_address
from flowloom.functions.hashing import keyed_hash
from flowloom.operators.days import collect_day_counts
from flowloom.operators.feeds import (
    Feeds,
    FeedStatus,
    get_feed_statuses,
    get_loaded_lines,
    explode_addresses,
)
from flowloom.operators.ordering import add_row_index_by_group
from flowloom.operators.sizing import SizedTable, local_table, measure_size
from flowloom.schema import BENIGN, DEFAULT_SEED, MALICIOUS, POOL_KINDS
from flowloom.session import checkpoint

logger = logging.getLogger(__name__)

# The address used for each pool when it would otherwise be empty.
FALLBACK_ADDRESSES = {MALICIOUS: "198.51.100.1", BENIGN: "8.8.8.8"}

# Each day has as many private addresses as flows, capped at this limit.
MAX_PRIVATE_ADDRESSES = 10_000

_POOL_SCHEMA = "kind string, ip string, feed_count bigint, is_static boolean"


@dataclass(frozen=True)
class AddressPools:
    """The two non-empty pools. In each, ``slot`` is a zero-based index ordered by ``ip``."""

    malicious: SizedTable
    benign: SizedTable


def build_pools(feeds: Feeds) -> AddressPools:
    """Build both pools from the feeds and static addresses, indexed for sampling."""
    return index_pools(get_current_addresses(feeds))


def get_current_addresses(
    feeds: Feeds, statuses: list[FeedStatus] | None = None
) -> DataFrame:
    """Merge the addresses from each enabled feed's latest fetch with the static addresses.

    Feeds that failed to load are logged and skipped. Pass ``statuses`` to avoid recomputing them.
    """
    if statuses is None:
        statuses = get_feed_statuses(feeds.registry, feeds.fetches, feeds.lines)
    for feed in statuses:
        if feed.status not in ("loaded", "disabled"):
            logger.warning("Skipping feed %s: %s", feed.feed_name, feed.status)
    feed_addresses = explode_addresses(get_loaded_lines(feeds.lines, statuses))
    return merge_addresses(feed_addresses, feeds.static_addresses)


def merge_addresses(
    feed_addresses: DataFrame, static_addresses: DataFrame
) -> DataFrame:
    """Union and deduplicate by ``kind`` and ``ip``, adding ``feed_count`` and ``is_static``."""
    return (
        feed_addresses.select("kind", "ip", "fetch_id")
        .union(static_addresses.selectExpr("kind", "ip", "NULL"))
        .filter(col("kind").isin(*POOL_KINDS))
        .groupBy("kind", "ip")
        .agg(
            count_distinct("fetch_id").alias("feed_count"),
            bool_or(isnull("fetch_id")).alias("is_static"),
        )
    )


def with_fallbacks(addresses: DataFrame) -> DataFrame:
    """Append a fallback address for each empty pool to the output of :func:`merge_addresses`."""
    addresses = checkpoint(addresses)
    fallbacks = _get_required_fallbacks(
        dict(addresses.groupBy("kind").count().collect())
    )
    fallback_rows = [(kind, ip, 0, False) for kind, ip in fallbacks.items()]
    return addresses.union(
        local_table(addresses.sparkSession, fallback_rows, _POOL_SCHEMA)
    )


def index_pools(addresses: DataFrame) -> AddressPools:
    """Index distinct (``kind``, ``ip``) rows for sampling, using the fallback for empty pools."""
    pools = add_row_index_by_group(
        addresses.select("kind", "ip"), "kind", POOL_KINDS, "ip", "slot"
    )
    for kind, ip in _get_required_fallbacks(
        {kind: pool.rows for kind, pool in pools.items()}
    ).items():
        fallback_df = local_table(
            addresses.sparkSession, [(ip, 0)], "ip string, slot bigint"
        )
        pools[kind] = measure_size(fallback_df)
    return AddressPools(**pools)


def _get_required_fallbacks(pool_sizes: Mapping[str, int]) -> dict[str, str]:
    """Log the size of each pool, and return the fallback address of each empty one."""
    fallbacks = {
        kind: ip for kind, ip in FALLBACK_ADDRESSES.items() if not pool_sizes.get(kind)
    }
    for kind in POOL_KINDS:
        if kind in fallbacks:
            logger.warning(
                "The %s pool is empty; falling back to %s", kind, fallbacks[kind]
            )
        else:
            logger.info("The %s pool has %d addresses", kind, pool_sizes[kind])
    return fallbacks


def private_entry_bits(seed: int, entry_no: Column) -> Column:
    """Return the seeded hash used to generate private address ``entry_no`` of a ``source_day``."""
    return keyed_hash(seed, "private", "source_day", entry_no)


def mixed_pools(
    flows: DataFrame, pools: AddressPools, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Enumerate the mixed pool that enrichment samples from for each day in ``flows``."""
    spark = flows.sparkSession
    day_counts = collect_day_counts(flows)
    benign_df = pools.benign.table.select(
        explode(lit(sorted(day_counts)).cast("array<string>")).alias("source_day"),
        lit("benign").alias("origin"),
        col("slot").alias("entry_no"),
        "ip",
    )
    entry_no_expr = f"explode(sequence(0L, least(day_rows, {MAX_PRIVATE_ADDRESSES}) - 1)) AS entry_no"
    private_df = (
        local_table(spark, day_counts.items(), "source_day string, day_rows bigint")
        .selectExpr("source_day", "'private' AS origin", entry_no_expr)
        .withColumn("bits", private_entry_bits(seed, col("entry_no")))
        .withColumn("ip", generate_private_address(col("bits")))
    )
    return benign_df.unionByName(private_df.drop("bits"))
