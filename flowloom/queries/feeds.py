"""Queries that build address pools and report on their source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.operators import feed_history, pool_audit
from flowloom.operators.feeds import (
    filter_content_lines,
    compute_feed_health,
    get_feed_statuses,
    aggregate_fetch_addresses,
    line_text,
    get_loaded_lines,
    filter_usable_fetches,
)
from flowloom.operators.pools import get_current_addresses, with_fallbacks
from flowloom.operators.screening import screen_flows
from flowloom.operators.sizing import materialize
from flowloom.plans.address_history import merge_new_fetches
from flowloom.schema import BENIGN, MALICIOUS
from flowloom.session import get_output_folder
from flowloom.sources.tables import read_feeds, read_table
from flowloom.sources.versions import SnapshotTable


def _read_fetches_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_fetches"), read_table(
        spark, data_dir, "feed_lines"
    )


def build_address_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the malicious and benign pools from the enabled feeds and static addresses."""
    return with_fallbacks(get_current_addresses(read_feeds(spark, data_dir)))


def feed_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools' source lines, for tracing an address back to its feed and line number."""
    feeds = read_feeds(spark, data_dir)
    lines = get_loaded_lines(
        feeds.lines, get_feed_statuses(feeds.registry, feeds.fetches, feeds.lines)
    )
    return filter_content_lines(lines).select(
        "kind", "feed_name", "line_no", line_text().alias("line")
    )


def extract_feed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct IPv4 addresses from each usable fetch, across all feeds."""
    fetches, lines = _read_fetches_and_lines(spark, data_dir)
    addresses = aggregate_fetch_addresses(
        lines, materialize(filter_usable_fetches(fetches, lines))
    )
    return addresses.select(
        "fetch_id", "ip", "feed_name", "occurrences", "first_line_no"
    )


def report_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered feed's latest fetch status and its contribution to its pool."""
    return compute_feed_health(
        read_table(spark, data_dir, "feed_registry"),
        *_read_fetches_and_lines(spark, data_dir),
    )


def audit_pool_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pool addresses that are malformed, private, loopback or present in both pools."""
    return pool_audit.find_address_problems(build_address_pools(spark, data_dir))


def blocked_in_allowed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocklisted addresses in allowlisted CIDR blocks, which string matching would miss."""
    feeds = read_feeds(spark, data_dir)
    statuses = get_feed_statuses(feeds.registry, feeds.fetches, feeds.lines)
    allowlist_lines = get_loaded_lines(
        feeds.lines, [feed for feed in statuses if feed.kind == BENIGN]
    )
    blocked_addresses = with_fallbacks(get_current_addresses(feeds, statuses)).filter(
        col("kind") == MALICIOUS
    )
    return pool_audit.match_longest_prefix(
        blocked_addresses, pool_audit.listed_blocks(allowlist_lines)
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses shared by each pair of feeds, to help decide which to enable."""
    registry = read_table(spark, data_dir, "feed_registry")
    return feed_history.compute_overlap(
        registry, *_read_fetches_and_lines(spark, data_dir)
    )


def feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses added and removed between fetches, to show how fast stored days go stale."""
    return feed_history.compute_churn(*_read_fetches_and_lines(spark, data_dir))


def replay_pool_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's size as of each fetch time, excluding static addresses."""
    registry = read_table(spark, data_dir, "feed_registry")
    return feed_history.pool_sizes_over_time(
        registry, *_read_fetches_and_lines(spark, data_dir)
    )


def merge_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new history table of when each feed listed each address, merging in two batches."""
    history = SnapshotTable(
        spark, get_output_folder(spark, output_dir, "address-history")
    )
    return merge_new_fetches(
        *_read_fetches_and_lines(spark, data_dir), history, batches=2
    ).drop("last_fetch_id")


def screen_flows_by_blocklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each campus flow's endpoints against the blocklists as of its start time.

    For sources that were not listed at that time, also report the earliest later listing.
    """
    flows = read_table(spark, data_dir, "campus_flows")
    screened_flows = screen_flows(flows, read_feeds(spark, data_dir))
    return screened_flows.select(
        "flow_id", "src_feeds", "dst_feeds", "src_listed_later"
    )
