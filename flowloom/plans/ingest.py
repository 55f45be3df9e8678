"""Enrich the requested days with addresses and ingest them into a day store."""

from __future__ import annotations

import dataclasses
import functools
import itertools
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from flowloom.operators.days import complete_days, deduplicate_days
from flowloom.operators.enrichment import enrich
from flowloom.operators.feeds import Feeds
from flowloom.operators.pools import AddressPools, build_pools
from flowloom.operators.reshaping import conform_to_schema
from flowloom.operators.sizing import collect_bounded, local_table
from flowloom.operators.store_audit import compute_listed_shares
from flowloom.schema import ADDRESS_NAMES, DEFAULT_SEED, RECORD_CLASSES
from flowloom.session import run_concurrently
from flowloom.sources.day_store import PARTITION_COLUMNS, DayStore
from flowloom.sources.deliveries import DaySource, TableSource

logger = logging.getLogger(__name__)

DEFAULT_DAYS_PER_COMMIT = 50
DEFAULT_MIN_LISTED_SHARE = 0.5


@dataclasses.dataclass(frozen=True)
class IngestResult:
    """Stored flows for the requested days, and which days were written, reused or skipped."""

    flows: DataFrame
    total_rows: int
    written: tuple[str, ...]
    reused: tuple[str, ...]
    skipped: tuple[str, ...]


def ingest(
    days: Iterable[str] | None,
    source: DaySource,
    addresses: AddressPools | Feeds,
    store: DayStore,
    *,
    force: bool = False,
    seed: int = DEFAULT_SEED,
    days_per_commit: int = DEFAULT_DAYS_PER_COMMIT,
) -> IngestResult:
    """Enrich and write the days missing from the store, then read back all requested days.

    Complete days are reused with their existing addresses, even if no longer in the source.
    Days left open by a stream are overwritten, and days that are neither complete nor available
    are skipped. The job is therefore resumable and idempotent: a rerun finishes an interrupted
    run, and further reruns write nothing.

    Args:
        days: Days to ingest, deduplicated by exact name. Must not be empty.
        source: Source of the raw flows.
        addresses: Address pools to sample from, or feeds to build them from lazily.
        store: Store that persists the enriched flows.
        force: Also recompute complete days. Days missing from the source keep their existing rows.
        seed: Random seed for address assignment.
        days_per_commit: Number of days to read, write and commit per batch. An interrupted run
            loses at most one batch of work, so lower this if days are large.
    """
    days = deduplicate_days(days)
    completed_days = store.complete_days()
    pending_days = [day for day in days if force or day not in completed_days]

    @functools.cache
    def get_pools() -> AddressPools:
        return build_pools(addresses) if isinstance(addresses, Feeds) else addresses

    written_days: set[str] = set()
    for batch in itertools.batched(pending_days, days_per_commit):
        read_batch = functools.partial(source.deliver, batch)
        pools, deliveries = run_concurrently(store.spark, get_pools, read_batch)
        for flows, sizes in deliveries:
            if sizes:
                store.replace(
                    enrich(flows, pools, source.keys, seed=seed, day_sizes=sizes), sizes
                )
                written_days.update(sizes)

    completed_days |= written_days
    stored_counts = {
        day: count for day, count in store.day_sizes().items() if day in completed_days
    }
    result = IngestResult(
        flows=store.read(day for day in days if day in stored_counts),
        total_rows=sum(stored_counts.get(day, 0) for day in days),
        written=tuple(day for day in days if day in written_days),
        reused=tuple(
            day for day in days if day in stored_counts and day not in written_days
        ),
        skipped=tuple(day for day in days if day not in stored_counts),
    )
    if result.skipped:
        logger.warning("Skipping unknown or unavailable days: %s", list(result.skipped))
    logger.info(
        "Wrote %s, reused %s: %d rows", result.written, result.reused, result.total_rows
    )
    return result


def reenrich_stale_days(
    store: DayStore,
    feeds: Feeds,
    keys: Sequence[str] = (),
    *,
    min_listed_share: float = DEFAULT_MIN_LISTED_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[str, ...]:
    """Reassign addresses for stale days in the store and return the rewritten days.

    A day is stale if less than ``min_listed_share`` of its attacks come from the current malicious
    pool. Flows are read from the store, so the raw files are not required.
    """
    if not (completed_days := store.complete_days()):
        return ()
    flows = store.read(completed_days)
    pools = build_pools(feeds)
    stale_df = compute_listed_shares(flows, pools).filter(
        col("listed_share") < min_listed_share
    )
    days = sorted(row.source_day for row in collect_bounded(stale_df, "stale days"))
    if not days:
        return ()
    return ingest(
        days, TableSource(flows, keys), pools, store, force=True, seed=seed
    ).written


def import_store(
    stored_flows: DataFrame, store_files: DataFrame, store: DayStore
) -> None:
    """Import an existing store from a table of flows and a manifest of its completed files.

    All rows are written, partitioned by day and class, but a day is marked complete only if the
    manifest lists both classes. Other days stay invisible to readers, like the uncommitted output
    of an interrupted run.
    """
    complete_day_rows = collect_bounded(complete_days(store_files), "stored days")
    staged_write = store.stage(stored_flows)
    day_sizes = {
        row.source_day: staged_write.day_sizes.get(row.source_day, 0)
        for row in complete_day_rows
    }
    store.commit(dataclasses.replace(staged_write, day_sizes=day_sizes))


def count_stored_rows(store: DayStore, key: str) -> DataFrame:
    """Count stored rows, distinct keys and rows with both addresses for each day and class.

    The three counts match if every flow is stored exactly once with both addresses populated.
    """
    flows = conform_to_schema(
        store.read(), dict.fromkeys([*PARTITION_COLUMNS, key, *ADDRESS_NAMES], "string")
    )
    counts = flows.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("flow_count"),
        count_distinct(key).alias("distinct_flows"),
        expr("count_if(src_ip != '' AND dst_ip != '') AS addressed_flows"),
    )
    expected_partitions = itertools.product(store.day_sizes(), RECORD_CLASSES)
    partitions_df = local_table(
        flows.sparkSession,
        expected_partitions,
        "source_day string, record_class string",
    )
    return partitions_df.join(counts, list(PARTITION_COLUMNS), "left").fillna(0)
