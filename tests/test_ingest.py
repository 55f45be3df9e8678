"""Tests for the day store and its ingestion jobs."""

import dataclasses

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit
from flowloom.operators.sizing import local_table
from flowloom.plans.ingest import ingest, count_stored_rows
from flowloom.queries import day_files
from flowloom.queries import store as jobs
from flowloom.queries.common_sql import COMPLETE_DAYS, FLOW_SELECT_LIST, RECORD_CLASS
from flowloom.queries.day_files_sql import DAY_FILE_VIEWS, REQUESTED_RECORDS
from flowloom.queries.features_sql import build_features_sql
from flowloom.queries.store_sql import ATTACK_SOURCE_STATUS
from flowloom.sources.day_store import COMMITS_PER_SUMMARY, DayStore, WriteEntry
from flowloom.sources.deliveries import TableSource
from flowloom.sources.versions import CommitLog
from tests.awkward_tables import DAYS
from tests.support import (
    INF,
    assert_drawn_from_pools,
    assert_same_rows,
    get_file_mtimes,
    make_pools,
    run_sql,
)

SOURCE_DAYS = ["day0", "day1", "day2", "day3"]
REQUESTED_DAYS_SQL = "SELECT source_day FROM day_requests"
AVAILABLE_DAYS_SQL = (
    "SELECT source_day FROM flows INTERSECT SELECT source_day FROM day_catalog"
)


@pytest.fixture(scope="module")
def pools(spark):
    return make_pools(spark, ["198.18.0.1"], ["100.64.0.1"])


@pytest.fixture(scope="module")
def flows(spark):
    return spark.range(0, 400, 1, 4).selectExpr(
        "id",
        "concat('day', id % 4) AS source_day",
        "IF(id % 5 = 0, 'Bot', 'Benign') AS label",
    )


@pytest.fixture
def store(spark, tmp_path):
    return DayStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize("days", [None, []])
def test_ingest_requires_at_least_one_day(flows, pools, store, days):
    with pytest.raises(ValueError, match="one day"):
        ingest(days, TableSource(flows), pools, store)


def test_rerun_reuses_stored_days_without_writing(spark, flows, pools, store):
    source = TableSource(flows, ["id"], catalog=["day0", "day1", "lost"])
    first_run = ingest(["day1", "day0", "day1", "day2", "lost"], source, pools, store)
    assert (first_run.written, first_run.skipped) == (
        ("day1", "day0"),
        ("day2", "lost"),
    )
    assert first_run.total_rows == first_run.flows.count() == 200

    mtimes_before = get_file_mtimes(store.path)
    other_pools = make_pools(spark, ["198.18.9.9"])
    second_run = ingest(
        SOURCE_DAYS[:2], TableSource(flows, catalog=[]), other_pools, store
    )
    assert (second_run.written, second_run.reused) == ((), ("day0", "day1"))
    assert get_file_mtimes(store.path) == mtimes_before
    assert set(second_run.flows.collect()) == set(first_run.flows.collect())


def test_force_refresh_overwrites_only_refreshed_day_partitions(flows, pools, store):
    old_rows = set(
        ingest(SOURCE_DAYS, TableSource(flows, ["id"]), pools, store).flows.collect()
    )
    mtimes_before = get_file_mtimes(store.path)
    updated_source = TableSource(
        flows.filter("label = 'Benign' AND source_day != 'day1'"), ["id"]
    )
    result = ingest(["day0", "day1"], updated_source, pools, store, force=True)
    assert (result.written, result.reused) == (("day0",), ("day1",))
    assert store.read(["day0"]).groupBy("record_class").count().collect() == [
        ("benign", 80)
    ]
    assert set(store.read(SOURCE_DAYS[1:]).collect()) == {
        row for row in old_rows if row.source_day != "day0"
    }
    assert mtimes_before.items() <= get_file_mtimes(store.path).items()
    assert [path.rsplit("/", 1)[1] for path in store.unused_folders()] == [
        "source_day=day0"
    ]


def test_ingest_resumes_after_failure(spark, flows, pools, store, tmp_path):
    failing_flows = flows.withColumn(
        "label", expr("IF(id = 398, raise_error('lost'), label)")
    )
    with pytest.raises(PySparkException, match="lost"):
        ingest(
            SOURCE_DAYS,
            TableSource(failing_flows, ["id"]),
            pools,
            store,
            days_per_commit=1,
        )
    assert store.day_sizes() == {"day0": 100, "day1": 100}

    source = TableSource(flows, ["id"])
    resumed = ingest(SOURCE_DAYS, source, pools, DayStore(spark, store.path))
    assert resumed.written == ("day2", "day3")
    baseline = ingest(
        SOURCE_DAYS, source, pools, DayStore(spark, str(tmp_path / "unbroken"))
    )
    assert sorted(resumed.flows.collect()) == sorted(baseline.flows.collect())
    assert {row[1:] for row in count_stored_rows(store, "id").collect()} == {
        ("attack", 20, 20, 20),
        ("benign", 80, 80, 80),
    }


def test_staged_files_are_not_visible_until_committed(flows, store):
    staged_write = store.stage(flows.withColumn("record_class", lit("benign")))
    assert store.day_sizes() == {} and store.read().count() == 0
    assert store.unused_folders() == [f"{store.path}/{staged_write.version}"]
    store.commit(staged_write)
    assert store.read().count() == 400 and store.unused_folders() == []


def test_opening_store_reads_only_commits_since_last_checkpoint(
    spark, store, monkeypatch
):
    def commit(version, day_sizes, batch_id=None):
        store.commit(
            WriteEntry(
                f"v{version}",
                "parquet",
                "",
                day_sizes,
                batch_id,
                completes=batch_id is None,
            )
        )

    commit("first", {"old": 7, "day0": 1})
    commit("rare", {"open": 2}, "rare stream/0")
    for i in range(100):
        commit(i, {f"day{i % 3}": 1}, f"busy stream/{i}" if i % 40 else None)
    expected = store.day_sizes()
    commits_read = []
    original_read = CommitLog.read
    monkeypatch.setattr(
        CommitLog,
        "read",
        lambda log, n: commits_read.append(n) or original_read(log, n),
    )

    reopened = DayStore(spark, store.path)
    assert reopened.day_sizes() == expected
    assert expected == {"old": 7, "open": 2, "day0": 34, "day1": 20, "day2": 7}
    assert reopened.complete_days() == expected.keys() - {"open"}
    reopened.append(spark.range(0), "rare stream/0")
    assert len(commits_read) == 102 % COMMITS_PER_SUMMARY


def test_read_fails_when_day_files_are_missing(flows, store):
    staged_write = store.stage(flows.withColumn("record_class", lit("benign")))
    store.commit(dataclasses.replace(staged_write, day_sizes={"day0": 100, "gone": 5}))
    assert store.read(["day0"]).count() == 100
    with pytest.raises(FileNotFoundError, match="gone"):
        store.read()


def test_read_prunes_partitions_to_requested_days(flows, pools, store):
    ingest(SOURCE_DAYS, TableSource(flows, ["id"]), pools, store)
    input_files = store.read(["day2", "unknown"]).inputFiles()
    assert len(input_files) == 2 and all(
        "/source_day=day2/" in path for path in input_files
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_day_names_cannot_cause_path_traversal(spark, tmp_path, file_format):
    days = [
        *DAYS,
        "..",
        "/etc",
        "_hidden",
        ".",
        "a\nb",
        "a:b",
        "__HIVE_DEFAULT_PARTITION",
    ]
    days += ["long " * 60, "long " * 61]
    rows = [(day, "attack", index) for index, day in enumerate(days)]
    store = DayStore(spark, str(tmp_path / "my store"), file_format)
    store.replace(
        local_table(spark, rows, "source_day string, record_class string, id bigint")
    )
    assert [path.name for path in tmp_path.iterdir()] == ["my store"]
    assert sorted(store.read(days).collect()) == sorted(rows)


def test_writes_with_different_schemas_are_unioned_by_name(spark, store):
    partition_schema = "source_day string, record_class string"
    first_df = local_table(
        spark, [("a", "benign", 1, 1, 1)], f"{partition_schema}, x int, y int, z int"
    )
    second_df = local_table(
        spark, [("b", "attack", "n/a", 0.5)], f"{partition_schema}, y string, x double"
    )
    store.replace(first_df)
    store.replace(second_df)
    expected = [("a", "benign", 1.0, "1", 1), ("b", "attack", 0.5, "n/a", None)]
    assert_same_rows(store.read().collect(), expected)


def test_csv_store_round_trips_values_and_writes_both_class_partitions(spark, tmp_path):
    texts = [
        " a ",
        "\t",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\r\n",
        "\0",
        "#",
        "\ufeff",
    ]
    texts.append("x" * 10**6)
    numbers = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -0.0, INF, -INF, None]
    rows = [
        (text, number, "day", "benign") for text in [*texts, None] for number in numbers
    ]
    schema = "text string, `a, b` double, source_day string, record_class string"
    store = DayStore(spark, str(tmp_path), "csv")
    store.replace(local_table(spark, rows, schema))
    assert sorted(repr(tuple(row)) for row in store.read().collect()) == sorted(
        map(repr, rows)
    )
    [header_only_file] = tmp_path.glob("*/source_day=day/record_class=attack/*.csv")
    assert header_only_file.read_text() == 'text,"a, b"\n'


def assert_store_contents(
    rows, data_dir, written_days_sql, other_days_sql, other_origin
):
    written_sql = f"""
        SELECT source_day, flow_id, 'written', {RECORD_CLASS}, {FLOW_SELECT_LIST}
        FROM flows WHERE source_day IN ({written_days_sql})"""
    unchanged_sql = f"""
        SELECT src_ip, dst_ip, source_day, flow_id, '{other_origin}', record_class, {FLOW_SELECT_LIST}
        FROM stored_flows WHERE source_day IN (({other_days_sql}) EXCEPT ({written_days_sql}))"""
    written_rows = [row for row in rows if row.origin == "written"]
    assert_same_rows([row[2:] for row in written_rows], run_sql(written_sql, data_dir))
    assert_drawn_from_pools(written_rows, data_dir)
    assert_same_rows(
        [row for row in rows if row.origin != "written"],
        run_sql(unchanged_sql, data_dir),
    )


def test_ingest_missing_days(rows_of, any_dir):
    rows = rows_of(jobs.ingest_missing_days)
    missing_days_sql = (
        f"{REQUESTED_DAYS_SQL} INTERSECT {AVAILABLE_DAYS_SQL} EXCEPT ({COMPLETE_DAYS})"
    )
    assert_store_contents(
        rows,
        any_dir,
        missing_days_sql,
        f"{REQUESTED_DAYS_SQL} INTERSECT {COMPLETE_DAYS}",
        "reused",
    )


def test_force_refresh_days(rows_of, any_dir):
    rows = rows_of(jobs.force_refresh_days)
    assert_store_contents(
        rows,
        any_dir,
        f"{REQUESTED_DAYS_SQL} INTERSECT {AVAILABLE_DAYS_SQL}",
        COMPLETE_DAYS,
        "kept",
    )


def test_readdress_stale_days(rows_of, any_dir):
    rows = rows_of(jobs.readdress_stale_days)
    stale_days_sql = f"""SELECT source_day FROM ({ATTACK_SOURCE_STATUS}) GROUP BY source_day
                HAVING sum(day_share * (standing = 'listed')::INT) < 0.5"""
    expected = run_sql(
        f"""SELECT src_ip, dst_ip, source_day, flow_id,
                   IF(source_day IN ({stale_days_sql}), 'written', 'kept'), record_class, {FLOW_SELECT_LIST}
            FROM stored_flows WHERE source_day IN ({COMPLETE_DAYS})""",
        any_dir,
    )
    assert_same_rows([row[2:] for row in rows], [row[2:] for row in expected])
    assert {row[:5] for row in rows if row.origin == "kept"} <= {
        row[:5] for row in expected
    }
    assert_drawn_from_pools([row for row in rows if row.origin == "written"], any_dir)


def test_ingest_days_and_build_dataset_match_sql(rows_of, any_dir):
    rows = rows_of(day_files.ingest_days)
    expected_sql = f"""WITH {DAY_FILE_VIEWS}
        SELECT source_day, line_no,
               CASE WHEN list_contains(header, 'Label') THEN {RECORD_CLASS} ELSE 'benign' END,
               {FLOW_SELECT_LIST}
        FROM ({REQUESTED_RECORDS}) JOIN day_catalog USING (source_day)
        JOIN headers USING (file_name)"""
    assert_same_rows([row[2:] for row in rows], run_sql(expected_sql, any_dir))
    assert_drawn_from_pools(rows, any_dir)

    features = rows_of(day_files.build_dataset_end_to_end)
    assert {row[:4] for row in features} == {row[:4] for row in rows}
    records_sql = f"({REQUESTED_RECORDS})"
    features_sql = build_features_sql(records_sql, records_sql, "source_day, line_no")
    assert_same_rows([row[2:] for row in features], run_sql(features_sql, any_dir))
