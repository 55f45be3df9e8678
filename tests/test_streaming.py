"""Tests for streaming jobs, including restarts and micro-batch replay."""

import dataclasses
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from flowloom.operators.csv_records import extract_file_headers
from flowloom.operators.sizing import local_table
from flowloom.queries import streams
from flowloom.queries.common_sql import FLOW_SELECT_LIST, RECORD_CLASS
from flowloom.sources.day_store import DayStore
from flowloom.sources.tables import TABLE_SCHEMAS, read_feeds
from flowloom.sources.text_lines import LINE_SCHEMA
from flowloom.sources.versions import SnapshotTable
from flowloom.streaming.backfill import backfill
from flowloom.streaming.ingest import start_day_file_ingest, start_enrichment
from flowloom.streaming.sinks import StreamConfig
from flowloom.streaming.summaries import (
    start_address_pools,
    start_label_counts,
    start_scaler_statistics,
)
from tests.support import (
    assert_drawn_from_pools,
    assert_same_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directory and run a job until all available input is processed."""

    def append_and_run(df, job):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox"))
        job(stream_df, StreamConfig(str(tmp_path / "checkpoint"))).awaitTermination()

    return append_and_run


def inject_failure_after(monkeypatch, target, method_name):
    """Make a job fail once, after a write but before the batch is committed to the checkpoint."""
    original = getattr(target, method_name)

    def write_then_fail(*args):
        original(*args)
        monkeypatch.undo()
        raise OSError("lost")

    monkeypatch.setattr(target, method_name, write_then_fail)


def test_stream_enrich_flows(rows_of, any_dir):
    rows = rows_of(streams.stream_enrich_flows)
    passthrough_sql = (
        f"SELECT flow_id, source_day, {RECORD_CLASS}, {FLOW_SELECT_LIST} FROM flows"
    )
    assert_same_rows([row[2:] for row in rows], run_sql(passthrough_sql, any_dir))
    assert_drawn_from_pools(rows, any_dir, private_count=10_000)


def test_failure_between_store_and_quarantine_loses_no_data(
    spark, tmp_path, deliver, monkeypatch
):
    csv_lines = ["Label", "Benign", "too,many", "Bot"]
    lines_df = local_table(
        spark, [("a.csv", *line) for line in enumerate(csv_lines)], LINE_SCHEMA
    )
    store = DayStore(spark, str(tmp_path / "store"))
    quarantine = DayStore(spark, str(tmp_path / "quarantine"))
    job = partial(
        start_day_file_ingest,
        headers=extract_file_headers(lines_df),
        catalog={"day": "a.csv"},
        store=store,
        quarantine=quarantine,
    )
    inject_failure_after(monkeypatch, store, "commit")
    with pytest.raises(StreamingQueryException, match="lost"):
        deliver(lines_df.filter("line_no >= 2"), job)
    deliver(lines_df.filter("line_no < 2"), job)
    stored_rows = store.read().select("line_no", "record_class").collect()
    assert sorted(stored_rows) == [(1, "benign"), (3, "attack")]
    [quarantined_row] = quarantine.read().collect()
    assert quarantined_row == (
        "day",
        "malformed",
        "a.csv",
        2,
        "too_many_fields",
        "too,many",
    )


def test_replayed_batch_is_aggregated_exactly_once(
    spark, tmp_path, deliver, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path / "statistics"))
    job = partial(start_scaler_statistics, table=table, measures=["id"])
    deliver(spark.range(1), job)
    assert table.read().collect() == [("id", True, 1, 0.0, 0.0)]
    inject_failure_after(monkeypatch, table, "publish")
    with pytest.raises(StreamingQueryException, match="lost"):
        deliver(spark.range(1, 4), job)
    deliver(spark.range(4, 7), job)
    assert_same_rows(table.read().collect(), [("id", False, 7, 3.0, 2.0)])


def test_backfill_publishes_after_each_batch(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "counts"))
    flows_df = spark.range(90).selectExpr(
        "id", "'01/01/1970 00:59:59' AS flow_time", "'Bot' AS label"
    )
    job = partial(start_label_counts, table=table)
    backfill(flows_df, "id", str(tmp_path), job, state_partitions=2)
    assert table.versions() == 3
    assert table.read().collect() == [(datetime(1970, 1, 1), "Bot", 90)]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_fetch_is_retracted_on_invalid_line_or_newer_fetch(spark, tmp_path, deliver):
    tables = {
        "feed_registry": [(name, "malicious", "-", True) for name in "ab"],
        "feed_fetches": [
            (*fetch, datetime(2025, 1, 1), 200) for fetch in enumerate("ab")
        ],
    }
    feeds = read_feeds(spark, write_tables(tmp_path, tables))
    table = SnapshotTable(spark, str(tmp_path / "pools"))

    def start_job(lines_df, config):
        return start_address_pools(
            dataclasses.replace(feeds, lines=lines_df), config, table=table
        )

    def ingest_and_read_pool(*lines):
        deliver(local_table(spark, lines, TABLE_SCHEMAS["feed_lines"]), start_job)
        return {
            row.ip: row.feed_count
            for row in table.read().collect()
            if row.kind == "malicious"
        }

    # The invalid bytes are synthetic test data.
    initial_lines = [(0, 1, b"1.1.1.1 2.2.2.2"), (1, 1, b"2.2.2.2")]
    assert ingest_and_read_pool(*initial_lines) == {"1.1.1.1": 1, "2.2.2.2": 2}
    assert ingest_and_read_pool((0, 2, b"\xff"), (1, 2, b"2.2.2.2")) == {"2.2.2.2": 1}
    assert ingest_and_read_pool((0, 3, b"3.3.3.3"), (1, 3, b"\xff")) == {
        "198.51.100.1": 0
    }

    newer_fetches = [
        (2, "a", datetime(2025, 1, 2), 200),
        (3, "a", datetime(2025, 1, 3), 200),
    ]
    for fetch, line in zip(newer_fetches, [b"4.4.4.4 5.5.5.5", b"5.5.5.5"]):
        fetch_df = local_table(spark, [fetch], TABLE_SCHEMAS["feed_fetches"])
        feeds = dataclasses.replace(feeds, fetches=feeds.fetches.union(fetch_df))
        assert ingest_and_read_pool((fetch[0], 1, line)) == dict.fromkeys(
            line.decode().split(), 1
        )
