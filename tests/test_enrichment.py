"""Tests for flow enrichment: address pools, record classification and IP sampling."""

import ipaddress
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from flowloom.operators import row_keys
from flowloom.operators.pools import mixed_pools
from flowloom.operators.sizing import local_table
from flowloom.queries import enrichment as jobs
from flowloom.queries.common_sql import FLOW_SELECT_LIST, RECORD_CLASS
from tests.support import (
    NAN,
    assert_drawn_from_pools,
    assert_same_rows,
    make_pools,
    private_network,
    read_pools,
    run_sql,
)

MALICIOUS_IPS = [f"198.18.0.{host}" for host in range(20)]
BENIGN_IPS = [f"100.64.{host // 250}.{host % 250}" for host in range(2500)]


@pytest.fixture(scope="module")
def pools(spark):
    return make_pools(spark, MALICIOUS_IPS, BENIGN_IPS)


@pytest.fixture(scope="module")
def flows(spark):
    return spark.range(60_000).selectExpr(
        "id",
        "IF(id < 50, 'quiet', 'busy') AS source_day",
        "IF(id % 3 = 0, 'Bot', 'Benign') AS label",
    )


def is_within_binomial_tolerance(count, trials, probability):
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_private_ips_are_uniformly_distributed_in_each_range(flows, pools):
    private_ips = [
        row.ip
        for row in mixed_pools(flows, pools).filter("origin = 'private'").collect()
    ]
    bucket_counts = Counter()
    for ip in private_ips:
        network = private_network(ip)
        offset = int(ipaddress.ip_address(ip)) - int(network.network_address)
        bucket_counts[network, 4 * offset // network.num_addresses] += 1
    assert len(bucket_counts) == 12
    assert all(
        is_within_binomial_tolerance(count, len(private_ips), 1 / 12)
        for count in bucket_counts.values()
    )


def test_row_keys_are_unique_and_preserve_values(spark):
    rows = [
        (0.0, 1, None),
        (-0.0, 1, None),
        (0.0, None, 1),
        (NAN, 1, 1),
        (NAN, 1, 1),
        (None, 1, 1),
    ]
    df = local_table(spark, rows, "x double, a bigint, b bigint")
    keyed_rows = row_keys.with_row_key(df).collect()
    assert sorted(repr(row[:3]) for row in keyed_rows) == sorted(map(repr, rows))
    assert len({row[3:] for row in keyed_rows}) == len(rows)


def test_duplicate_rows_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(row_keys, "COPIES_PER_CHUNK", 100)
    keyed_df = row_keys.with_row_key(
        spark.range(10_050).selectExpr("least(id, 100) AS x")
    )
    rows = keyed_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.copy_no for row in rows if row.x == 100) == list(range(9950))
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_enrich_flows(rows_of, any_dir):
    rows = rows_of(jobs.enrich_flows)
    passthrough_sql = (
        f"SELECT flow_id, source_day, {RECORD_CLASS}, {FLOW_SELECT_LIST} FROM flows"
    )
    assert_same_rows([row[2:] for row in rows], run_sql(passthrough_sql, any_dir))
    assert_drawn_from_pools(rows, any_dir)


def test_replace_lab_addresses(rows_of, any_dir):
    rows = rows_of(jobs.replace_lab_addresses)
    passthrough_select = (
        f"SELECT source_day, {RECORD_CLASS}, * EXCLUDE (source_day, src_ip, dst_ip)"
    )
    assert_same_rows(
        [row[2:] for row in rows],
        run_sql(f"{passthrough_select} FROM lab_flows", any_dir),
    )
    assert_drawn_from_pools(rows, any_dir)


def test_build_mixed_pools(rows_of, any_dir):
    entries = defaultdict(dict)
    for day, origin, entry_no, ip in rows_of(jobs.build_mixed_pools):
        entries[day, origin][entry_no] = ip
    daily_counts = run_sql("SELECT source_day, count(*) FROM flows GROUP BY 1", any_dir)
    benign_entries = dict(enumerate(sorted(read_pools(any_dir)["benign"])))
    assert len(entries) == 2 * len(daily_counts)
    for day, flow_count in daily_counts:
        assert entries[day, "benign"] == benign_entries
        assert sorted(entries[day, "private"]) == list(range(min(flow_count, 10_000)))
        assert all(map(private_network, entries[day, "private"].values()))


def test_label_address_summary(rows_of, any_dir):
    rows = rows_of(jobs.label_address_summary)
    label_counts = run_sql(
        f"SELECT label, {RECORD_CLASS}, count(*) FROM flows GROUP BY 1", any_dir
    )
    assert_same_rows([row[:3] for row in rows], label_counts)
    n_malicious, n_benign = (
        len(read_pools(any_dir)[kind]) for kind in ("malicious", "benign")
    )
    daily_counts_sql = """SELECT label, count(*), least(sum(count(*)) OVER (PARTITION BY source_day), 10000)
               FROM flows GROUP BY source_day, label"""
    daily_counts = run_sql(daily_counts_sql, any_dir)
    for row in rows:
        assert 1 <= row.distinct_sources <= row.flow_count
        if row.record_class == "attack":
            expected = n_malicious * (1 - (1 - 1 / n_malicious) ** row.flow_count)
        else:
            counts_for_label = [
                (count, n_private)
                for label, count, n_private in daily_counts
                if label == row.label
            ]
            miss_probs = [
                (1 - 1 / (n_benign + n_private)) ** count
                for count, n_private in counts_for_label
            ]
            expected = n_benign * (1 - math.prod(miss_probs))
            expected += sum(
                n_private * (1 - miss_prob)
                for (_, n_private), miss_prob in zip(counts_for_label, miss_probs)
            )
        assert abs(row.distinct_sources - expected) <= 3 * math.sqrt(expected) + 1


def test_preview_addresses(rows_of, any_dir):
    stored_rows = set(
        run_sql("SELECT flow_id, src_ip, dst_ip, label FROM stored_flows", any_dir)
    )
    rows = set(rows_of(jobs.preview_addresses))
    assert rows <= stored_rows and len(rows) == min(10, len(stored_rows))
