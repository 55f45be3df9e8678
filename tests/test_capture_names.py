"""Tests for tables and files that use the capture tools' original column names."""

import csv
import json

import pytest
from flowloom.operators.features import preprocess
from flowloom.plans.publishing import COLUMNS_FILE, publish_capture
from flowloom.queries import day_files
from flowloom.queries.day_files_sql import DAY_FILE_VIEWS, FILE_SCHEMAS
from flowloom.schema import FlowNames
from flowloom.sources.deliveries import CsvSource, plain_file_reader
from tests.support import assert_same_rows, make_pools, run_sql

ATTACKER_IP = "198.18.0.1"


@pytest.fixture(scope="module")
def pools(spark):
    return make_pools(spark, [ATTACKER_IP], ["100.64.0.1"])


def test_published_part_files_are_plain_csv_with_original_header(
    spark, pools, tmp_path
):
    records = ['007,1.1.1.1,Bot,"a, ""b"""', *(f"{i},,Bot,NA" for i in range(25_000))]
    (tmp_path / "raw").write_text("\n".join(["Code,From,Kind,Code", *records]))
    source = CsvSource({"day": "raw"}, plain_file_reader(spark, tmp_path))
    output_dir = tmp_path / "out"
    publish_capture(
        ["day"], source, pools, str(output_dir), names=FlowNames("Kind", "From", "To")
    )

    def read_parts(record_class):
        paths = output_dir.glob(f"*/record_class={record_class}/*/part-*")
        return [list(csv.reader(path.read_text().splitlines())) for path in paths]

    header = ["From", "To", "Code", "Kind", "Code"]
    assert read_parts("benign") and all(
        part == [header] for part in read_parts("benign")
    )
    assert len(read_parts("attack")) > 1 and all(
        part[0] == header for part in read_parts("attack")
    )
    rows = [(row[0], *row[2:]) for part in read_parts("attack") for row in part[1:]]
    assert len(rows) == 25_001
    assert {
        (ATTACKER_IP, "007", "Bot", 'a, "b"'),
        (ATTACKER_IP, "7", "Bot", ""),
    } <= set(rows)
    saved_schema = json.loads(
        (output_dir / "source_day=day" / COLUMNS_FILE).read_text()
    )
    assert saved_schema["columns"][2:] == [
        ["Code", "bigint"],
        ["Kind", "string"],
        ["Code", "string"],
    ]


def test_publish_capture_csv(rows_of, any_dir):
    rows = rows_of(day_files.publish_capture_csv)
    expected_sql = f"""WITH {DAY_FILE_VIEWS}
        SELECT source_day, ['Src IP', 'Dst IP'] || list(column_name ORDER BY column_no),
               list(coalesce(value, '') ORDER BY column_no), list(inferred_type ORDER BY column_no)
        FROM cells JOIN ({FILE_SCHEMAS}) USING (file_name, column_no, column_name)
        JOIN day_catalog USING (file_name) SEMI JOIN day_requests USING (source_day)
        WHERE column_name NOT IN ('Src IP', 'Dst IP') GROUP BY source_day, line_no"""
    assert_same_rows(
        [(row.source_day, *row[4:]) for row in rows], run_sql(expected_sql, any_dir)
    )
    ingested_rows = rows_of(day_files.ingest_days)
    expected_addresses = [
        (row.source_day, row.record_class, row.src_ip, row.dst_ip)
        for row in ingested_rows
    ]
    assert_same_rows([row[:4] for row in rows], expected_addresses)
