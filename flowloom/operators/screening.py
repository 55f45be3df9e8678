"""Point-in-time screening of recorded flows against blocklists, as of each flow's start time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
)

from flowloom.operators.feeds import (
    Feeds,
    aggregate_fetch_addresses,
    filter_usable_fetches,
)
from flowloom.operators.sizing import look_up, materialize
from flowloom.schema import MALICIOUS


def build_listing_intervals(feeds: Feeds, kind: str = MALICIOUS) -> DataFrame:
    """Build the contiguous ``[since, until)`` intervals in which an enabled feed lists an ``ip``.

    A fetch is effective until its feed's next fetch, usable or not. Of fetches with the same
    timestamp, only the highest id counts. ``until`` is null while the address is still listed.
    """
    feed_window = Window.partitionBy("feed_name").orderBy("fetched_at", "fetch_id")
    enabled_feeds = feeds.registry.filter(col("enabled") & (col("kind") == kind))
    effective_fetches = (
        feeds.fetches.join(enabled_feeds, "feed_name", "left_semi")
        .withColumn("until", lead("fetched_at").over(feed_window))
        .filter("NOT until <=> fetched_at")
    )
    listings = aggregate_fetch_addresses(
        feeds.lines, materialize(filter_usable_fetches(effective_fetches, feeds.lines))
    )

    # An address has at most one row per fetch, even if it is duplicated in the feed lines.
    listing_window = Window.partitionBy("ip", "feed_name").orderBy("fetched_at")
    return (
        listings.repartition("ip")
        .withColumn(
            "is_new", ~lag("until").over(listing_window).eqNullSafe(col("fetched_at"))
        )
        .withColumn("spell", count_if("is_new").over(listing_window))
        .groupBy("ip", "feed_name", "spell")
        .agg(
            F.min("fetched_at").alias("since"),
            max_by("until", "fetched_at").alias("until"),
        )
        .drop("spell")
    )


def screen_flows(flows: DataFrame, feeds: Feeds) -> DataFrame:
    """Add the blocklists that listed ``src_ip`` and ``dst_ip`` as of each flow's ``started_at``.

    ``src_feeds`` and ``dst_feeds`` hold the feed names in code point order. For a source that was
    unlisted at the time, ``src_listed_later`` is its earliest subsequent listing time. All three
    are null if ``started_at`` is null. Each endpoint joins to at most one row, so high-traffic or
    frequently listed addresses cause no join fan-out.
    """
    interval = struct("feed_name", "since", "until")
    by_address = build_listing_intervals(feeds).groupBy(col("ip").alias("_ip"))
    intervals = materialize(
        by_address.agg(sort_array(collect_list(interval)).alias("spells"))
    )

    covers_start = (
        "spell -> spell.since <= started_at AND (spell.until > started_at) IS NOT FALSE"
    )
    output_exprs = {}
    for endpoint in ("src", "dst"):
        # Look up null addresses as '', because a null join key cannot be salted.
        keyed = flows.withColumn("_ip", coalesce(f"{endpoint}_ip", lit("")))
        flows = look_up(keyed, intervals.renamed(spells=f"_{endpoint}"), ["_ip"]).drop(
            "_ip"
        )
        output_exprs[f"{endpoint}_feeds"] = (
            f"coalesce(filter(_{endpoint}, {covers_start}).feed_name, array())"
        )
    next_listed_at = "array_min(filter(_src.since, since -> since > started_at))"
    output_exprs["src_listed_later"] = (
        f"IF(exists(_src, {covers_start}), NULL, {next_listed_at})"
    )
    return flows.withColumns(
        {
            name: expr(f"IF(started_at IS NULL, NULL, {sql})")
            for name, sql in output_exprs.items()
        }
    ).drop("_src", "_dst")
