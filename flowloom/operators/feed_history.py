"""Analyse feed churn, overlap and address history.

Addresses are first deduplicated within each fetch. A group or window for one address therefore
has at most one row per fetch, regardless of how often the address appears in the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    when,
)

from flowloom.operators.feeds import (
    aggregate_fetch_addresses,
    get_latest_fetches,
    filter_usable_fetches,
)
from flowloom.operators.pools import FALLBACK_ADDRESSES
from flowloom.operators.sizing import collect_bounded, materialize
from flowloom.schema import POOL_KINDS

HISTORY_SCHEMA = (
    "feed_name string, ip string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "fetch_count bigint, last_fetch_id bigint, is_listed boolean"
)


def _feed_history_window() -> Window:
    return Window.partitionBy("feed_name").orderBy("fetched_at", "fetch_id")


def compute_churn(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the addresses added and removed between each feed's consecutive usable fetches.

    ``returned_count`` counts the added addresses that the feed had listed in an earlier fetch.
    """
    numbered_fetches = materialize(
        filter_usable_fetches(fetches, lines).withColumn(
            "step", row_number().over(_feed_history_window())
        )
    )
    fetches_since_last_seen = col("step") - lag("step").over(
        Window.partitionBy("feed_name", "ip").orderBy("step")
    )
    address_counts = (
        aggregate_fetch_addresses(lines, numbered_fetches)
        .withColumn("steps_since", fetches_since_last_seen)
        .groupBy("fetch_id")
        .agg(
            count("*").alias("address_count"),
            expr("count_if(steps_since = 1) AS kept_count"),
            expr("count_if(steps_since > 1) AS returned_count"),
        )
    )
    previous_count = lag("address_count", default=0).over(_feed_history_window())
    return (
        numbered_fetches.table.join(address_counts, "fetch_id", "left")
        .fillna(0, ["address_count", "kept_count", "returned_count"])
        .select(
            "fetch_id",
            "feed_name",
            lag("fetch_id").over(_feed_history_window()).alias("previous_fetch_id"),
            "address_count",
            expr("address_count - kept_count AS added_count"),
            (previous_count - col("kept_count")).alias("removed_count"),
            "returned_count",
        )
    )


def compute_overlap(
    registry: DataFrame, fetches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute address overlap and Jaccard similarity of registered feeds' latest usable fetches.

    Addresses are counted by the set of feeds that list them. These few counts are then summed
    into one overlap matrix row per feed, which avoids generating feed pairs for every address.
    """
    registered_fetches = fetches.join(registry, "feed_name", "left_semi")
    latest_fetches = materialize(
        get_latest_fetches(filter_usable_fetches(registered_fetches, lines))
    )
    feed_set_counts = (
        aggregate_fetch_addresses(lines, latest_fetches)
        .groupBy("ip")
        .agg(sort_array(collect_list("feed_name")).alias("feed_names"))
        .groupBy("feed_names")
        .count()
    )
    map_args = []
    for feed in collect_bounded(latest_fetches.table, "feeds"):
        contains_feed = array_contains("feed_names", feed.feed_name)
        map_args += [lit(feed.feed_name), F.sum(when(contains_feed, col("count")))]
    overlap_counts = (
        feed_set_counts.withColumn("feed_a", explode("feed_names"))
        .groupBy("feed_a")
        .agg(create_map(*map_args).cast("map<string, bigint>").alias("shared"))
        .selectExpr("feed_a", "explode(shared) AS (feed_b, shared_count)")
        .filter("shared_count > 0")
    )
    # A feed's largest overlap is with itself, so its maximum shared count equals its size.
    overlap_with_sizes = overlap_counts.selectExpr(
        "feed_a",
        "feed_b",
        "max(shared_count) OVER (PARTITION BY feed_a) AS size_a",
        "max(shared_count) OVER (PARTITION BY feed_b) AS size_b",
        "shared_count",
    )
    jaccard = expr("shared_count / (size_a + size_b - shared_count)")
    return overlap_with_sizes.filter("feed_a < feed_b").withColumn("jaccard", jaccard)


def pool_sizes_over_time(
    registry: DataFrame, fetches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each pool's size as of each fetch time, excluding static addresses.

    A fetch is valid until its feed's next fetch. Each address's validity intervals are merged,
    and a merged interval contributes +1 to the pool size at its start and -1 at its end. The cost
    therefore scales with the number of lines rather than lines multiplied by fetch times.
    """
    enabled_feeds = registry.filter(col("enabled") & col("kind").isin(*POOL_KINDS))
    fetch_intervals = fetches.join(
        enabled_feeds.select("feed_name", "kind"), "feed_name"
    ).withColumn("until", lead("fetched_at").over(_feed_history_window()))
    usable_intervals = materialize(filter_usable_fetches(fetch_intervals, lines))
    interval_events = expr("stack(2, fetched_at, 1, until, -1) AS (as_of, change)")

    active_feed_count = F.sum("change").over(
        Window.partitionBy("kind", "ip").orderBy("as_of")
    )
    address_changes = (
        aggregate_fetch_addresses(lines, usable_intervals)
        .select("kind", "ip", interval_events)
        .filter("as_of IS NOT NULL")
        .repartition("kind", "ip")
        .groupBy("kind", "ip", "as_of")
        .agg(F.sum("change").alias("change"))
        .withColumn("givers", active_feed_count)
        .selectExpr(
            "as_of",
            "kind",
            "0 AS feeds",
            "int(givers > 0) - int(givers > change) AS ips",
        )
    )
    feed_changes = (
        usable_intervals.table.select("kind", interval_events)
        .filter("as_of IS NOT NULL")
        .selectExpr("as_of", "kind", "change AS feeds", "0 AS ips")
    )
    fetch_times = fetches.select(
        col("fetched_at").alias("as_of"), explode(lit(list(POOL_KINDS))).alias("kind")
    ).selectExpr("*", "0 AS feeds", "0 AS ips")

    cumulative_window = Window.partitionBy("kind").orderBy("as_of")
    fallback_map = create_map(
        *[lit(text) for pair in FALLBACK_ADDRESSES.items() for text in pair]
    )
    return (
        address_changes.union(feed_changes)
        .union(fetch_times)
        .groupBy("as_of", "kind")
        .agg(F.sum("feeds").alias("feeds"), F.sum("ips").alias("ips"))
        .withColumns(
            {
                "feeds": F.sum("feeds").over(cumulative_window),
                "ips": F.sum("ips").over(cumulative_window),
            }
        )
        .select(
            "as_of",
            "kind",
            col("feeds").alias("loaded_feeds"),
            expr("greatest(ips, 1) AS pool_size"),
            when(col("ips") == 0, fallback_map[col("kind")]).alias("fallback_ip"),
        )
    )


def upsert_address_history(
    history: DataFrame, new_addresses: DataFrame, latest_fetches: DataFrame
) -> DataFrame:
    """Upsert the addresses from previously unprocessed fetches into the address history.

    Args:
        history: The existing history, matching ``HISTORY_SCHEMA``.
        new_addresses: The result of ``aggregate_fetch_addresses`` for the new fetches, which may
            arrive out of order.
        latest_fetches: Each feed's latest ``fetch_id`` across both existing and new fetches.
    """
    updates = new_addresses.selectExpr(
        "feed_name",
        "ip",
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
        "1L AS fetch_count",
        "fetch_id AS last_fetch_id",
    )
    merged_history = (
        history.drop("is_listed")
        .unionByName(updates)
        .groupBy("feed_name", "ip")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("fetch_count").alias("fetch_count"),
            expr(
                "max(struct(last_seen, last_fetch_id)).last_fetch_id AS last_fetch_id"
            ),
        )
    )
    return (
        merged_history.join(
            latest_fetches.select("feed_name", "fetch_id"), "feed_name", "left"
        )
        .withColumn("is_listed", expr("last_fetch_id <=> fetch_id"))
        .drop("fetch_id")
    )
