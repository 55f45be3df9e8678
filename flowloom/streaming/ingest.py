"""Exactly-once streaming ingestion of flows into a day store, including arbitrarily late data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowloom.operators import csv_records
from flowloom.operators.days import collect_day_counts
from flowloom.operators.enrichment import enrich
from flowloom.operators.pools import MAX_PRIVATE_ADDRESSES, AddressPools
from flowloom.operators.sizing import SizedTable
from flowloom.schema import DEFAULT_SEED, FLOW_COLUMNS, CsvColumn
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import with_source_day, count_day_records
from flowloom.streaming.sinks import StreamConfig


def start_enrichment(
    flows: DataFrame,
    run: StreamConfig,
    *,
    pools: AddressPools,
    keys: Sequence[str],
    store: DayStore,
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Enrich a stream of flows and append them to a store.

    A day's row count is not known in advance, so every day uses the maximum number of private
    addresses. Sampled values depend only on the seed and on a flow's day and ``keys``, not on
    micro-batch boundaries.
    """
    if not keys:
        raise ValueError(
            "A stream needs keys, since copies of a row may lie in different batches"
        )

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        enriched_df = enrich(
            batch_df, pools, keys, seed=seed, day_sizes=MAX_PRIVATE_ADDRESSES
        )
        store.append(enriched_df, batch_key, collect_day_counts(batch_df))

    return run.append(flows, write_batch)


def start_day_file_ingest(
    lines: DataFrame,
    run: StreamConfig,
    *,
    headers: SizedTable,
    catalog: Mapping[str, str],
    store: DayStore,
    quarantine: DayStore,
    columns: Sequence[CsvColumn] = FLOW_COLUMNS,
) -> StreamingQuery:
    """Parse a stream of day file lines into a store and quarantine malformed records.

    ``headers`` must be known in advance because lines may arrive out of order. Lines from files
    that have no header or are not in the catalog are ignored.
    """

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        checked_df = csv_records.check_data_lines(batch_df, headers, columns)
        record_counts = count_day_records(checked_df, headers, catalog)
        flows = csv_records.parse_and_classify_flows(
            with_source_day(checked_df, catalog), columns
        )
        store.append(flows, batch_key, _drop_empty_days(record_counts.day_sizes))
        quarantine.append(
            record_counts.malformed,
            batch_key,
            _drop_empty_days(record_counts.malformed_counts),
        )

    return run.append(lines, write_batch)


def _drop_empty_days(day_counts: Mapping[str, int]) -> dict[str, int]:
    return {day: row_count for day, row_count in day_counts.items() if row_count}
