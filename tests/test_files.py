"""Tests for reading day files and feed files from disk, including end-to-end CLI builds."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from flowloom import cli
from flowloom.operators.feeds import get_feed_statuses
from flowloom.operators.pools import build_pools
from flowloom.plans.dataset import build_dataset
from flowloom.plans.ingest import ingest
from flowloom.plans.validation import load_with_quarantine
from flowloom.queries.day_files import csv_infer_scan
from flowloom.queries.day_files_sql import DAY_FILE_VIEWS, REQUESTED_RECORDS
from flowloom.settings import load_settings
from flowloom.sources import deliveries
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import CsvSource, plain_file_reader
from flowloom.sources.feature_files import FIT_FOLDER, load_fit
from flowloom.sources.feed_files import FeedFile, read_feed_files
from flowloom.sources.tables import read_feeds, read_table
from flowloom.sources.text_lines import read_text_files
from tests.support import assert_same_rows, make_pools, run_sql

# Both files are synthetic test data, including the unclosed quote and the repeated header.
MONDAY_CSV = """Dst Port,Tot Bytes,Is Retry,Label
80,1,true,Benign
Dst Port,Tot Bytes,Is Retry,Label
22,3,FALSE,Bot
22,3,false,"Bo
"""
TUESDAY_CSV = "Tot Bytes,Src IP,Dst Port\r\n2.5,10.9.9.9,443\r\n\r\ninf,10.9.9.9,53"
CATALOG = {"Mon": "mon.csv", "Tue": "tue [v2] 100%+.csv", "Wed": "absent.csv"}


@pytest.fixture
def raw(tmp_path):
    (tmp_path / CATALOG["Mon"]).write_text(MONDAY_CSV)
    (tmp_path / CATALOG["Tue"]).write_text(TUESDAY_CSV, encoding="utf-8-sig")
    return tmp_path


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = ["x" * (i % 13) for i in range(3000)]
    (tmp_path / "long").write_text("\n".join(lines))
    (tmp_path / "short.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    paths = {name: str(tmp_path / name) for name in ("long", "short.gz", "absent")}
    expected = [("long", line_no, line) for line_no, line in enumerate(lines, 1)]
    expected += [("short.gz", 1, "one"), ("short.gz", 2, "two")]
    assert sorted(read_text_files(spark, paths).collect()) == expected


def test_reads_files_in_place_and_fails_if_splits_change(spark, tmp_path, configure):
    (tmp_path / "day").write_text("line\n" * 2000)
    lines = read_text_files(spark, {"day": str(tmp_path / "day")})
    assert lines.inputFiles() == [(tmp_path / "day").as_uri()]
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    with pytest.raises(PySparkException, match="changed"):
        lines.collect()


def test_only_requested_files_are_restored(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        deliveries, "scratch_folder", lambda *_: str(tmp_path / "restored")
    )
    reader = deliveries.restored_file_reader(
        read_table(spark, awkward_dir, "flow_csv_lines")
    )
    source = CsvSource({"a": "plain.csv", "b": "no label.csv"}, reader)
    with pytest.raises(ValueError, match="one day"):
        source.scan([])
    assert not list(tmp_path.iterdir())
    extra_fields = [row.extra_fields for row in source.scan(["a"]).collect()]
    assert ["Note=100% + a\r\nline end"] in extra_fields
    assert [path.name for path in tmp_path.glob("restored/file*")] == [
        "file_name=plain.csv"
    ]


def test_stored_values_are_independent_of_batch_size(spark, tmp_path):
    files = {"a": "Code\n007\n1e3", "b": "Code,Count\nx7,5", "c": "Count\n6"}
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    source = CsvSource(
        dict(zip(files, files)), plain_file_reader(spark, tmp_path), infer_types=True
    )
    for batch_size in (1, 50):
        store = DayStore(spark, str(tmp_path / f"store{batch_size}"))
        flows = ingest(
            files, source, make_pools(spark), store, days_per_commit=batch_size
        ).flows
        assert_same_rows(
            flows.select("source_day", "code", "count").collect(),
            [("a", "7.0", None), ("a", "1000.0", None), ("b", "x7", 5), ("c", None, 6)],
        )


def test_dirty_wide_file_produces_training_ready_features(spark, tmp_path, empty_dir):
    extra_columns = [f"Extra {i}" for i in range(75)]
    lines = [["Flow ID", "Flow Duration", "Label", "label", "Vlan", *extra_columns]]
    for row_idx, (duration, label) in enumerate(
        [("1", "Benign"), ("junk", "Bot"), ("5", "Bot")]
    ):
        extra_values = [str(row_idx * (col_idx + 0.5)) for col_idx in range(75)]
        lines.append(
            [
                f"10.0.0.{row_idx}-10.0.0.9",
                duration,
                label,
                label,
                str(row_idx),
                *extra_values,
            ]
        )
    (tmp_path / "wide").write_text("\n".join(map(",".join, [*lines, lines[0]])))
    source = CsvSource(
        {"day": "wide"}, plain_file_reader(spark, tmp_path), infer_types=True
    )
    store = DayStore(spark, str(tmp_path / "store"))
    dataset = build_dataset(
        ["day"], source, read_feeds(spark, empty_dir), store, leave_out=["vlan"]
    )

    scaled_columns = ["flow_duration", *(f"extra_{i}" for i in range(75))]
    features = dataset.features.toPandas()
    assert set(features) == {
        "src_ip",
        "dst_ip",
        "source_day",
        "line_no",
        "label",
        *scaled_columns,
    }
    assert list(features[scaled_columns].std(ddof=0)) == pytest.approx([1] * 76)
    assert {"flow_id", "label_2", "vlan"} <= set(store.read().columns)


def test_types_are_inferred_across_files(spark, raw, caplog):
    source = CsvSource(
        CATALOG, plain_file_reader(spark, raw), drop_repeated_headers=True
    )
    records = source.scan(["Mon", "Tue", "Wed", "Thu"], infer_all=True).drop(
        "extra_fields"
    )
    assert records.dtypes[2:] == [
        ("dst_port", "bigint"),
        ("label", "string"),
        ("tot_bytes", "double"),
        ("is_retry", "boolean"),
    ]
    assert sorted(records.collect()) == [
        ("Mon", 2, 80, "Benign", 1.0, True),
        ("Mon", 4, 22, "Bot", 3.0, False),
        ("Tue", 2, 443, None, 2.5, None),
        ("Tue", 4, 53, None, float("inf"), None),
    ]
    assert "['Wed', 'Thu']" in caplog.text and "1 malformed" in caplog.text


def test_deliver_keeps_extra_columns_and_classifies_per_file(spark, raw, caplog):
    [batch] = CsvSource(CATALOG, plain_file_reader(spark, raw)).deliver(list(CATALOG))
    assert batch.day_sizes == {"Mon": 3, "Tue": 2}
    assert (
        f"{CATALOG['Tue']} has no 'Label'" in caplog.text
        and "mon.csv has" not in caplog.text
    )
    assert sorted(
        batch.flows.select("source_day", "record_class", "tot_bytes").collect()
    ) == [
        ("Mon", "attack", "3"),
        ("Mon", "attack", "Tot Bytes"),
        ("Mon", "benign", "1"),
        ("Tue", "benign", "2.5"),
        ("Tue", "benign", "inf"),
    ]


def test_csv_infer_scan_preserves_all_values(rows_of, any_dir):
    rows = rows_of(csv_infer_scan)
    keys = run_sql(f"SELECT source_day, line_no FROM ({REQUESTED_RECORDS})", any_dir)
    assert_same_rows([row[:2] for row in rows], keys)
    non_null_counts = {
        row[:2]: sum(value is not None for value in row[2:-1]) + len(row[-1])
        for row in rows
    }
    expected_sql = f"""WITH {DAY_FILE_VIEWS}
        SELECT source_day, line_no, count(value) FROM cells JOIN day_catalog USING (file_name)
        SEMI JOIN day_requests USING (source_day) WHERE clean GROUP BY ALL"""
    assert all(
        non_null_counts[day, line_no] == count
        for day, line_no, count in run_sql(expected_sql, any_dir)
    )


def test_strict_load_accepts_or_rejects_every_line(spark, awkward_dir, tmp_path):
    result = load_with_quarantine(
        read_table(spark, awkward_dir, "flow_csv_lines"), str(tmp_path / "load")
    )
    lines = run_sql(
        f"WITH {DAY_FILE_VIEWS} SELECT file_name, line_no FROM lines", awkward_dir
    )
    accepted = result.accepted.collect()
    assert_same_rows([row[:2] for row in accepted + result.rejected.collect()], lines)
    assert result.counts["no label.csv"] == (1, 2)
    assert (80, 0, 1000.0, " Benign") in {
        (row.dst_port, row.protocol, row.flow_byts_s, row.label) for row in accepted
    }


def test_only_enabled_and_readable_feed_files_are_loaded(spark, tmp_path):
    # The feeds and the invalid byte are synthetic test data.
    contents = {
        "good": b"# 192.0.2.1\n\t# note\x0c192.0.2.2\r\n203.0.113.0/24 # 999.1.1.1\nhost192.0.2.5",
        "off": b"192.0.2.3",
        "corrupt": b"192.0.2.4\n\xff",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = [
        FeedFile(name, "malicious", str(tmp_path / name), enabled=name != "off")
        for name in [*contents, "absent"]
    ]
    feeds = read_feed_files(spark, files, {"benign": ["9.9.9.9"]})
    statuses = get_feed_statuses(feeds.registry, feeds.fetches, feeds.lines)
    assert {feed.feed_name: feed.status for feed in statuses} == {
        "good": "loaded",
        "off": "disabled",
        "corrupt": "bad_encoding",
        "absent": "failed",
    }
    pools = build_pools(feeds)
    slots = dict(pools.malicious.table.collect())
    assert slots == {"192.0.2.2": 0, "203.0.113.0": 1, "999.1.1.1": 2}
    assert dict(pools.benign.table.collect()) == {"9.9.9.9": 0}


def test_cli_build_end_to_end(spark, raw, capsys):
    settings_path = raw / "settings.toml"
    catalog = "\n".join(f'{day} = "{name}"' for day, name in CATALOG.items())
    settings_path.write_text(f"""day_files = "{raw}"
            output = "{raw}/out"
            days = ["Mon"]
            feeds.block = {{ kind = "malicious", path = "{raw}/block.txt", enabled = true }}
            [catalog]
            {catalog}""")

    def run_build(blocked_ip, *args):
        (raw / "block.txt").write_text(blocked_ip)
        cli.main(["build", str(settings_path), *args])
        attacks = (
            DayStore(spark, f"{raw}/out/store").read().where("record_class = 'attack'")
        )
        return json.loads(capsys.readouterr().out), {
            row.src_ip for row in attacks.collect()
        }

    report, attacker_ips = run_build("192.0.2.1", "--no-features")
    assert (report["total_rows"], report["features_path"], attacker_ips) == (
        3,
        None,
        {"192.0.2.1"},
    )
    quarantine = DayStore(spark, f"{raw}/out/quarantine")
    [quarantined_row] = quarantine.read().collect()
    assert quarantined_row == (
        "Mon",
        "malformed",
        "mon.csv",
        5,
        "bad_quotes",
        '22,3,false,"Bo',
    )

    report, attacker_ips = run_build("192.0.2.2", "--days", *CATALOG, "--sample", "4")
    days = [report[f"{outcome}_days"] for outcome in ("reused", "written", "skipped")]
    assert (days, attacker_ips) == ([["Mon"], ["Tue"], ["Wed"]], {"192.0.2.1"})
    features = spark.read.parquet(report["features_path"])
    assert (report["total_rows"], report["preprocessed_rows"], features.count()) == (
        5,
        4,
        4,
    )
    assert sum(row.tot_bytes for row in features.collect()) == pytest.approx(0)
    fit = load_fit(spark, f"{report['features_path']}/{FIT_FOLDER}")
    assert set(fit.columns) == set(features.columns) and "tot_bytes" in fit.scales

    (raw / CATALOG["Mon"]).write_text(MONDAY_CSV.replace('"Bo', "Bot"))
    report, attacker_ips = run_build("192.0.2.3", "--force", "--no-features")
    assert (report["written_days"], attacker_ips) == (["Mon"], {"192.0.2.3"})
    assert (report["total_rows"], quarantine.read().count()) == (4, 0)

    cli.main(["inspect", f"{raw}/out/store"])
    report = json.loads(capsys.readouterr().out)
    assert list(report["largest_labels"].items()) == [
        ("Bot", 2),
        ("Benign", 1),
        ("Label", 1),
    ]
    assert report["total_rows"] == len(report["preview"]) == 6

    cli.main(["publish", str(settings_path), f"{raw}/published"])
    assert json.loads(capsys.readouterr().out) == {"Mon": 4}


def test_cli_lists_and_runs_builtin_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "label_distribution" in capsys.readouterr().out
    cli.main(
        ["query", "encode_labels", awkward_dir, "--output", str(tmp_path / "codes")]
    )
    flows = read_table(spark, awkward_dir, "flows")
    assert spark.read.parquet(str(tmp_path / "codes")).count() == flows.count()
    cli.main(
        ["query", "export_class_split_csv", awkward_dir, "--save-in", str(tmp_path)]
    )
    assert DayStore(spark, str(tmp_path / "csv-export")).read().count() == flows.count()


@pytest.mark.parametrize(
    "old, new", [("sample_size", "sampel_size"), ('"benign"', '"good"')]
)
def test_load_settings_rejects_unknown_keys_and_values(tmp_path, old, new):
    example_path = Path(__file__).parents[1] / "examples" / "settings.toml"
    assert [feed.kind for feed in load_settings(example_path).feeds] == [
        "malicious",
        "benign",
    ]
    (tmp_path / "typo.toml").write_text(example_path.read_text().replace(old, new))
    with pytest.raises(ValueError, match=new.strip('"')):
        load_settings(tmp_path / "typo.toml")
