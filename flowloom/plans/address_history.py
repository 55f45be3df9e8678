"""Incrementally maintain a history table of when each feed listed each address."""

from __future__ import annotations

import logging
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowloom.operators.feed_history import HISTORY_SCHEMA, upsert_address_history
from flowloom.operators.feeds import (
    aggregate_fetch_addresses,
    get_latest_fetches,
    filter_usable_fetches,
)
from flowloom.operators.sizing import local_table, materialize
from flowloom.session import checkpoint
from flowloom.sources.versions import SnapshotTable

logger = logging.getLogger(__name__)

_LEDGER_FOLDER = "_fetches"
_LEDGER_SCHEMA = (
    "fetch_id bigint, feed_name string, fetched_at timestamp_ntz, merged boolean"
)


def merge_new_fetches(
    fetches: DataFrame, lines: DataFrame, history: SnapshotTable, batches: int = 1
) -> DataFrame:
    """Merge usable, unprocessed fetches into ``history`` and return the updated table.

    Fetches are processed in up to ``batches`` id ranges. Each batch publishes the table together
    with its ledger (see :func:`read_ledger`), so a restart neither repeats nor skips a fetch.
    Processed fetches may be omitted from the input, and delisted addresses stay in the table.
    """
    spark = lines.sparkSession
    new_fetches = checkpoint(
        fetches.join(read_ledger(spark, history), "fetch_id", "left_anti")
    )
    min_id, max_id = new_fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    if min_id is not None:
        boundaries = {
            min_id + (max_id - min_id + 1) * i // batches for i in range(batches + 1)
        }
        for start, end in pairwise(sorted(boundaries)):
            # This predicate is pushed down to the scan, so a merge does not read the whole archive.
            in_range = col("fetch_id").between(start, end - 1)
            _merge_batch(new_fetches.filter(in_range), lines.filter(in_range), history)
    return _read_history(spark, history)


def read_ledger(spark: SparkSession, history: SnapshotTable) -> DataFrame:
    """Read the ledger of processed fetches; ``merged`` marks those that were usable and merged."""
    if not history.exists():
        return local_table(spark, [], _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(
        f"{history.current_folder()}/{_LEDGER_FOLDER}"
    )


def _read_history(spark: SparkSession, history: SnapshotTable) -> DataFrame:
    return (
        history.read() if history.exists() else local_table(spark, [], HISTORY_SCHEMA)
    )


def _merge_batch(fetches: DataFrame, lines: DataFrame, history: SnapshotTable) -> None:
    spark = lines.sparkSession
    usable_fetches = materialize(filter_usable_fetches(fetches, lines))
    merged_flags = usable_fetches.table.selectExpr("fetch_id", "true AS merged")
    new_entries = (
        fetches.drop("http_status").join(merged_flags, "fetch_id", "left").fillna(False)
    )
    ledger = read_ledger(spark, history).unionByName(new_entries)
    latest_fetches = materialize(get_latest_fetches(ledger.filter("merged"))).for_join()
    snapshot = upsert_address_history(
        _read_history(spark, history),
        aggregate_fetch_addresses(lines, usable_fetches),
        latest_fetches,
    )
    history.publish(
        snapshot, attach=lambda path: ledger.write.parquet(f"{path}/{_LEDGER_FOLDER}")
    )
    logger.info("Merged %d fetches into the address history", usable_fetches.rows)
