"""Data quality checks for stored, enriched flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from flowloom.functions.addresses import classify_address, is_present
from flowloom.functions.labels import record_class
from flowloom.operators.feeds import Feeds, filter_usable_fetches, explode_addresses
from flowloom.operators.pools import AddressPools, get_current_addresses, with_fallbacks
from flowloom.operators.reshaping import explode_endpoints
from flowloom.operators.sizing import look_up, materialize
from flowloom.schema import ATTACK, MALICIOUS, RECORD_CLASSES


def audit_days(stored_flows: DataFrame, store_files: DataFrame) -> DataFrame:
    """Report whether each day is complete and count its rows with data quality issues.

    ``leftover_rows`` are in incomplete files, ``misfiled_rows`` are stored under a class that
    does not match their label, and ``unaddressed_rows`` lack a source or destination address.
    """
    has_addresses = is_present(col("src_ip")) & is_present(col("dst_ip"))
    file_stats = stored_flows.groupBy("source_day", "record_class").agg(
        count("*").alias("rows"),
        count_if(col("record_class") != record_class()).alias("misfiled"),
        count_if(~has_addresses).alias("unaddressed"),
    )
    completed_files = store_files.selectExpr(
        "source_day", "record_class", "true AS finished"
    ).distinct()
    completed_class_count = count_if(
        col("finished") & col("record_class").isin(*RECORD_CLASSES)
    )
    return (
        file_stats.join(completed_files, ["source_day", "record_class"], "full")
        .fillna(0)
        .groupBy("source_day")
        .agg(
            (completed_class_count == len(RECORD_CLASSES)).alias("is_complete"),
            F.sum("rows").alias("row_count"),
            expr("sum(IF(finished, 0, rows)) AS leftover_rows"),
            F.sum("misfiled").alias("misfiled_rows"),
            F.sum("unaddressed").alias("unaddressed_rows"),
        )
    )


def count_attacks_by_listing_status(stored_flows: DataFrame, feeds: Feeds) -> DataFrame:
    """Count each day's attacks by the current blocklist status of their source address.

    A source is 'listed' if it is in the current malicious pool, 'listed_elsewhere_or_before' if
    it appears in any usable fetch of a registered blocklist, and otherwise 'never_listed' or
    'no_address'. A day with few listed sources is stale.
    """
    malicious_pool = with_fallbacks(get_current_addresses(feeds)).filter(
        col("kind") == MALICIOUS
    )
    blocklists = feeds.registry.filter(col("kind") == MALICIOUS)
    fetches = feeds.fetches.join(blocklists, "feed_name", "left_semi")
    usable_fetches = materialize(filter_usable_fetches(fetches, feeds.lines))
    ever_listed = explode_addresses(
        look_up(feeds.lines, usable_fetches, ["fetch_id"], "left_semi")
    )
    listings = (
        ever_listed.selectExpr("ip AS src_ip", "false AS in_pool")
        .union(malicious_pool.selectExpr("ip AS src_ip", "true AS in_pool"))
        .groupBy("src_ip")
        .agg(bool_or("in_pool").alias("in_pool"))
    )
    has_address = is_present(col("src_ip"))
    listing_status = (
        when(~has_address, "no_address")
        .when(col("in_pool"), "listed")
        .when(~col("in_pool"), "listed_elsewhere_or_before")
        .otherwise("never_listed")
    )
    daily_total = F.sum("flow_count").over(Window.partitionBy("source_day"))
    return (
        stored_flows.filter(col("record_class") == ATTACK)
        .groupBy("source_day", "src_ip")
        .count()
        .join(listings, "src_ip", "left")
        .groupBy("source_day", listing_status.alias("standing"))
        .agg(
            F.sum("count").alias("flow_count"),
            count_if(has_address).alias("source_count"),
        )
        .withColumn("day_share", col("flow_count") / daily_total)
    )


def compute_listed_shares(stored_flows: DataFrame, pools: AddressPools) -> DataFrame:
    """Compute ``listed_share``, the daily fraction of attacks with a source in the malicious pool.

    Days without attacks are omitted.
    """
    return (
        stored_flows.filter(col("record_class") == ATTACK)
        .groupBy("source_day", col("src_ip").alias("ip"))
        .count()
        .join(pools.malicious.for_join(), "ip", "left")
        .groupBy("source_day")
        .agg(expr("sum(IF(slot IS NULL, 0, count)) / sum(count) AS listed_share"))
    )


def summarise_address_ranges(stored_flows: DataFrame) -> DataFrame:
    """Count flows and distinct addresses per day, class, endpoint and address range."""
    group_cols = ["source_day", "record_class", "endpoint"]
    ip = col("ip")
    group_total = F.sum("flow_count").over(Window.partitionBy(*group_cols))
    return (
        stored_flows.select("source_day", "record_class", explode_endpoints())
        .groupBy(*group_cols, "ip")
        .count()
        .groupBy(*group_cols, classify_address(ip).alias("address_range"))
        .agg(
            F.sum("count").alias("flow_count"),
            count_if(is_present(ip)).alias("address_count"),
        )
        .withColumn("share", col("flow_count") / group_total)
    )
