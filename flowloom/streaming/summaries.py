"""Summary tables maintained incrementally from a stream.

Earlier input is never reprocessed. The counts and statistics are streaming aggregations without a
watermark: late flows are always included, and the state is only as large as the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, is_valid_utf8, lit, when
from pyspark.sql.streaming import StreamingQuery

from flowloom.functions.addresses import extract_addresses, is_blank_or_comment
from flowloom.operators.features import scaler_statistics
from flowloom.operators.feeds import (
    Feeds,
    get_download_statuses,
    line_text,
    get_loaded_lines,
)
from flowloom.operators.label_reports import count_labels_by_hour
from flowloom.operators.pools import merge_addresses, with_fallbacks
from flowloom.operators.sizing import collect_bounded, local_table, look_up, materialize
from flowloom.schema import MEASURES
from flowloom.sources.filesystem import Folder
from flowloom.sources.versions import SnapshotTable
from flowloom.streaming.sinks import StreamConfig

_LISTING_SCHEMA = "ip string, fetch_id bigint"


def start_label_counts(
    flows: DataFrame, run: StreamConfig, *, table: SnapshotTable
) -> StreamingQuery:
    """Maintain flow counts per clock hour and label."""
    return run.publish(count_labels_by_hour(flows), table.publish)


def start_scaler_statistics(
    flows: DataFrame,
    run: StreamConfig,
    *,
    table: SnapshotTable,
    measures: Sequence[str] = MEASURES,
) -> StreamingQuery:
    """Maintain the mean, standard deviation and constant flag, with one state row per measure."""
    return run.publish(scaler_statistics(flows, measures), table.publish)


def start_address_pools(
    feeds: Feeds, run: StreamConfig, *, table: SnapshotTable
) -> StreamingQuery:
    """Maintain both address pools as new fetches arrive on the ``feeds.lines`` stream.

    Each micro-batch appends its distinct addresses per fetch to a table in the checkpoint directory,
    with a null address marking an invalid line. A replayed batch only adds harmless duplicates.
    The pools are then derived from the latest fetches only, so a newer fetch supersedes an older
    one, and an invalid line retracts all addresses previously loaded from its fetch.
    """
    spark = feeds.registry.sparkSession
    listings_dir = Folder(spark, f"{run.checkpoint}/listings")
    text = line_text()
    extracted_ips = when(~is_valid_utf8(text), array(lit(None).cast("string"))).when(
        ~is_blank_or_comment(text), extract_addresses(text)
    )

    def update_pools(batch_df: DataFrame, _: str) -> None:
        statuses = get_download_statuses(feeds.registry, feeds.fetches)
        current_fetch_ids = [
            feed.fetch_id for feed in statuses if feed.status == "loaded"
        ]
        # Lines may arrive before their fetch is recorded, so drop only fetches known to be inactive.
        inactive_fetches = materialize(
            feeds.fetches.select("fetch_id").filter(
                ~col("fetch_id").isin(current_fetch_ids)
            )
        )
        candidate_lines_df = look_up(
            batch_df, inactive_fetches, ["fetch_id"], "left_anti"
        )
        new_listings_df = candidate_lines_df.select(
            "fetch_id", explode(extracted_ips).alias("ip")
        ).distinct()
        new_listings_df.write.partitionBy("fetch_id").parquet(
            listings_dir.path, mode="append"
        )

        listings_df = _read_listings(spark, listings_dir, current_fetch_ids)
        invalid_fetches = collect_bounded(
            listings_df.filter("ip IS NULL").select("fetch_id").distinct(), "feeds"
        )
        valid_feeds = [
            feed for feed in statuses if (feed.fetch_id,) not in invalid_fetches
        ]
        addresses = merge_addresses(
            get_loaded_lines(listings_df, valid_feeds), feeds.static_addresses
        )
        table.publish(with_fallbacks(addresses))

    return run.append(feeds.lines, update_pools)


def _read_listings(
    spark: SparkSession, listings_dir: Folder, fetch_ids: Sequence[int]
) -> DataFrame:
    """Read the stored addresses for the given fetches without listing any other partitions."""
    partitions = [
        name
        for fetch_id in fetch_ids
        if listings_dir.exists(name := f"fetch_id={fetch_id}")
    ]
    if not partitions:
        return local_table(spark, [], _LISTING_SCHEMA)
    reader = spark.read.schema(_LISTING_SCHEMA).option("basePath", listings_dir.path)
    return reader.parquet(*[f"{listings_dir.path}/{name}" for name in partitions])
