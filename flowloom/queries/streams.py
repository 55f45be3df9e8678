"""Streaming jobs that each replay a full table in several batches, restarting after each batch."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flowloom.operators.csv_records import extract_file_headers
from flowloom.operators.pools import build_pools
from flowloom.operators.reshaping import conform_to_schema
from flowloom.queries.features import ID_TYPES
from flowloom.schema import ADDRESS_TYPES, FLOW_TYPES, MEASURES
from flowloom.session import scratch_folder
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import with_source_day
from flowloom.sources.tables import read_catalog, read_feeds, read_table
from flowloom.sources.versions import SnapshotTable
from flowloom.streaming import ingest, summaries
from flowloom.streaming.backfill import backfill
from flowloom.streaming.sinks import StreamConfig


def stream_enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flows as they arrive, append them to a day store and return its final contents."""
    folder = scratch_folder(spark, "enrichment-stream")
    store = DayStore(spark, f"{folder}/store")
    pools = build_pools(read_feeds(spark, data_dir))
    start_query = partial(
        ingest.start_enrichment, pools=pools, keys=["flow_id"], store=store
    )
    backfill(read_table(spark, data_dir, "flows"), "flow_id", folder, start_query)
    return conform_to_schema(
        store.read(), ADDRESS_TYPES | ID_TYPES | {"record_class": "string"} | FLOW_TYPES
    )


def stream_ingest_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines as they arrive and return stored and quarantined record counts per day."""
    folder = scratch_folder(spark, "day-file-stream")
    store = DayStore(spark, f"{folder}/store")
    quarantine = DayStore(spark, f"{folder}/quarantine")
    lines = read_table(spark, data_dir, "flow_csv_lines")
    headers = extract_file_headers(lines)
    catalog = read_catalog(spark, data_dir)
    start_query = partial(
        ingest.start_day_file_ingest,
        headers=headers,
        catalog=catalog,
        store=store,
        quarantine=quarantine,
    )
    backfill(lines, "line_no", folder, start_query)
    return (
        store.read()
        .selectExpr("source_day", "record_class AS fate")
        .union(quarantine.read().select("source_day", "record_class"))
        .union(
            with_source_day(headers.table, catalog).selectExpr("source_day", "'header'")
        )
        .groupBy("source_day")
        .agg(
            expr("count_if(fate = 'benign') AS benign_rows"),
            expr("count_if(fate = 'attack') AS attack_rows"),
            expr("count_if(fate = 'malformed') AS malformed_lines"),
        )
    )


def _run_summary_stream(
    rows: DataFrame, arrival_column: str, start: Callable[..., StreamingQuery]
) -> DataFrame:
    """Replay rows through a streaming job and return the final contents of its output table."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "summary-stream")
    table = SnapshotTable(spark, f"{folder}/table")
    parallelism = spark.sparkContext.defaultParallelism
    backfill(
        rows,
        arrival_column,
        folder,
        partial(start, table=table),
        state_partitions=parallelism,
    )
    return table.read()


def stream_address_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed lines and return the final pool table, with corrupt fetches retracted."""
    feeds = read_feeds(spark, data_dir)

    def start_query(
        lines: DataFrame, config: StreamConfig, table: SnapshotTable
    ) -> StreamingQuery:
        streaming_feeds = dataclasses.replace(feeds, lines=lines)
        return summaries.start_address_pools(streaming_feeds, config, table=table)

    return _run_summary_stream(feeds.lines, "line_no", start_query)


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flows and return hourly counts per label, including late-arriving flows."""
    flows = read_table(spark, data_dir, "flows").select("flow_id", "flow_time", "label")
    return _run_summary_stream(flows, "flow_id", summaries.start_label_counts)


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flows and return each measure's scaler statistics and constant flag."""
    flows = read_table(spark, data_dir, "flows").select("flow_id", *MEASURES)
    return _run_summary_stream(flows, "flow_id", summaries.start_scaler_statistics)
