"""Extract IP addresses from downloaded feeds.

A *fetch* is one download of a whole feed. It is *usable* if the server returned HTTP 200 and every
line is valid UTF-8. An invalid byte suggests a corrupt download, so the whole fetch is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    is_valid_utf8,
    max_by,
    struct,
)

from flowloom.functions.addresses import extract_addresses, is_blank_or_comment
from flowloom.operators.sizing import (
    SizedTable,
    collect_bounded,
    local_lookup,
    local_table,
    look_up,
)

HTTP_OK = 200


@dataclass(frozen=True)
class Feeds:
    """Input DataFrames for building the address pools.

    Attributes:
        registry: ``feed_name``, ``kind`` and ``enabled``, one row per feed.
        fetches: ``fetch_id``, ``feed_name``, ``fetched_at`` and ``http_status``.
        lines: ``fetch_id``, ``line_no`` and the bytes of the line as ``raw_line``.
        static_addresses: ``kind`` and ``ip`` of manually added addresses.
    """

    registry: DataFrame
    fetches: DataFrame
    lines: DataFrame
    static_addresses: DataFrame


class FeedStatus(NamedTuple):
    """The status of a registered feed's latest fetch.

    ``status`` is 'disabled', 'never_fetched', 'failed', 'bad_encoding' or 'loaded'.
    """

    feed_name: str
    kind: str
    fetch_id: int | None
    status: str


_STATUS_SCHEMA = "feed_name string, kind string, fetch_id bigint, status string"


def line_text() -> Column:
    """Return ``raw_line`` cast to a string."""
    return col("raw_line").cast("string")


def filter_content_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank and comment-only lines."""
    return lines.filter(~is_blank_or_comment(line_text()))


def explode_addresses(lines: DataFrame) -> DataFrame:
    """Explode content lines into one row per ``ip``, including addresses in trailing comments."""
    return filter_content_lines(lines).withColumn(
        "ip", explode(extract_addresses(line_text()))
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each feed, breaking ties by highest ``fetch_id``."""
    latest_fetch = max_by(struct(*fetches.columns), struct("fetched_at", "fetch_id"))
    return (
        fetches.groupBy("feed_name")
        .agg(latest_fetch.alias("newest"))
        .select("newest.*")
    )


def _find_corrupt_fetches(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_valid_utf8(line_text())).select("fetch_id").distinct()


def filter_usable_fetches(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the fetches with HTTP 200 and no invalid UTF-8, including those with no lines."""
    successful_fetches = fetches.filter(col("http_status") == HTTP_OK).drop(
        "http_status"
    )
    return successful_fetches.join(
        _find_corrupt_fetches(lines), "fetch_id", "left_anti"
    )


def aggregate_fetch_addresses(lines: DataFrame, fetches: SizedTable) -> DataFrame:
    """Return one row per given fetch and distinct ``ip``, with the columns of ``fetches``.

    ``occurrences`` counts the address's matches and ``first_line_no`` is where it first appears.
    """
    address_counts = (
        explode_addresses(look_up(lines, fetches, ["fetch_id"], "left_semi"))
        .groupBy("fetch_id", "ip")
        .agg(count("*").alias("occurrences"), F.min("line_no").alias("first_line_no"))
    )
    return look_up(address_counts, fetches, ["fetch_id"], "inner")


def get_download_statuses(registry: DataFrame, fetches: DataFrame) -> list[FeedStatus]:
    """Return each registered feed's status from metadata only, without reading any lines."""
    status_expr = f"""CASE WHEN enabled IS NOT TRUE THEN 'disabled'
                      WHEN fetch_id IS NULL THEN 'never_fetched'
                      WHEN http_status = {HTTP_OK} THEN 'loaded'
                      ELSE 'failed' END"""
    feeds = registry.join(get_latest_fetches(fetches), "feed_name", "left")
    rows = collect_bounded(
        feeds.selectExpr("feed_name", "kind", "fetch_id", status_expr), "feeds"
    )
    return [FeedStatus(*row) for row in rows]


def get_feed_statuses(
    registry: DataFrame, fetches: DataFrame, lines: DataFrame
) -> list[FeedStatus]:
    """Return each registered feed's status, never falling back to an older fetch on failure."""
    statuses = get_download_statuses(registry, fetches)
    corrupt_fetches = _find_corrupt_fetches(_filter_loaded_feeds(lines, statuses))
    corrupt_fetch_ids = {
        row.fetch_id for row in collect_bounded(corrupt_fetches, "feeds")
    }
    return [
        (
            feed._replace(status="bad_encoding")
            if feed.fetch_id in corrupt_fetch_ids
            else feed
        )
        for feed in statuses
    ]


def _filter_loaded_feeds(lines: DataFrame, statuses: list[FeedStatus]) -> DataFrame:
    """Filter lines to loaded fetches. Predicate pushdown lets the scan skip older fetches."""
    fetch_ids = [feed.fetch_id for feed in statuses if feed.status == "loaded"]
    return lines.filter(col("fetch_id").isin(fetch_ids))


def get_loaded_lines(lines: DataFrame, statuses: list[FeedStatus]) -> DataFrame:
    """Return the lines of the loaded feeds, with their ``feed_name`` and ``kind``."""
    feed_lookup = local_lookup(lines.sparkSession, statuses, _STATUS_SCHEMA).drop(
        "status"
    )
    return _filter_loaded_feeds(lines, statuses).join(feed_lookup, "fetch_id")


def compute_feed_health(
    registry: DataFrame, fetches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each registered feed's status, with line and address counts for its latest fetch.

    ``exclusive_count`` counts the addresses that no other loaded feed of the same kind lists,
    which is the feed's unique contribution to the pool.
    """
    statuses = get_feed_statuses(registry, fetches, lines)
    lines = get_loaded_lines(lines, statuses)
    line_counts = lines.groupBy("feed_name").agg(
        count("*").alias("line_count"),
        count_if(is_blank_or_comment(line_text())).alias("skipped_lines"),
    )
    address_counts = (
        explode_addresses(lines)
        .select("feed_name", "kind", "ip")
        .distinct()
        .withColumn("givers", count("*").over(Window.partitionBy("kind", "ip")))
        .groupBy("feed_name")
        .agg(
            count("*").alias("address_count"),
            expr("count_if(givers = 1) AS exclusive_count"),
        )
    )
    return (
        local_table(lines.sparkSession, statuses, _STATUS_SCHEMA)
        .join(line_counts, "feed_name", "left")
        .join(address_counts, "feed_name", "left")
        .fillna(0, ["line_count", "skipped_lines", "address_count", "exclusive_count"])
    )
