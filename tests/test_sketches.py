"""Tests that compare sketch estimates with exact results."""

import bisect
from collections import Counter, defaultdict

from flowloom.operators import sketches
from flowloom.queries import addresses, profiles
from flowloom.queries.common_sql import (
    BOTH_EDITIONS,
    RECORD_CLASS,
    distinct_count,
    union_for_each,
)
from flowloom.schema import FLOW_NAMES, MEASURES
from tests.support import run_sql


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def assert_heavy_hitters(rows, flows):
    counts_by_group = defaultdict(Counter)
    for edition, *ips in flows:
        for endpoint, ip in zip(["src", "dst"], ips):
            if ip is not None:
                counts_by_group[edition, endpoint][ip] += 1
    assert {row[:2] for row in rows} <= set(counts_by_group)
    for group, exact in counts_by_group.items():
        estimates = {row.ip: row.flow_estimate for row in rows if row[:2] == group}
        tolerance = exact.total() / 1000
        assert {ip for ip, count in exact.items() if count > 2 * tolerance} <= set(
            estimates
        )
        assert all(
            exact[ip] >= tolerance >= abs(count - exact[ip])
            for ip, count in estimates.items()
        )


def test_approx_column_distinct_counts(rows_of, any_dir):
    exact_sql = union_for_each(
        FLOW_NAMES,
        lambda name: f"SELECT source_day, '{name}', {distinct_count(name)} FROM flows GROUP BY 1",
    )
    exact_counts = {
        (day, name): count for day, name, count in run_sql(exact_sql, any_dir)
    }
    rows = rows_of(profiles.approx_column_distinct_counts)
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for row in rows:
        assert is_close(row.distinct_estimate, exact_counts[row[:2]])
        assert row.is_constant == (exact_counts[row[:2]] == 1)


def test_approx_distinct_addresses(rows_of, any_dir):
    exact_sql = """
        SELECT CASE WHEN source_day IS NULL THEN 'store' ELSE 'day' END, coalesce(source_day, ''),
               record_class, count(*), count(DISTINCT src_ip), count(DISTINCT dst_ip),
               count(DISTINCT src_ip || '>' || dst_ip)
        FROM stored_flows GROUP BY record_class, ROLLUP (source_day)"""
    exact_counts = {row[:4]: row[4:] for row in run_sql(exact_sql, any_dir)}
    rows = rows_of(addresses.approx_distinct_addresses)
    assert sorted(row[:4] for row in rows) == sorted(exact_counts)
    assert all(all(map(is_close, row[4:], exact_counts[row[:4]])) for row in rows)


def test_approx_measure_quantiles(rows_of, any_dir):
    exact_sql = union_for_each(
        MEASURES,
        lambda name: f"""SELECT {RECORD_CLASS}, '{name}', list_sort(list({name}::DOUBLE))
                         FROM flows WHERE isfinite({name}) GROUP BY 1""",
    )
    values_by_group = {row[:2]: row[2] for row in run_sql(exact_sql, any_dir)}
    rows = sorted(rows_of(profiles.approx_measure_quantiles))
    expected = [
        (*key, pct) for key in sorted(values_by_group) for pct in (1, 25, 50, 75, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for row in rows:
        values = values_by_group[row[:2]]
        count, fraction = len(values), row.pct / 100
        assert row.value_count == count and row.quantile_value in values
        assert (
            bisect.bisect_left(values, row.quantile_value)
            <= (fraction + 0.001) * count + 1
        )
        assert (
            bisect.bisect_right(values, row.quantile_value)
            >= (fraction - 0.001) * count - 1
        )


def test_approx_frequent_addresses(rows_of, any_dir):
    rows = rows_of(addresses.approx_frequent_addresses)
    flows = run_sql(f"SELECT edition, src_ip, dst_ip FROM ({BOTH_EDITIONS})", any_dir)
    assert_heavy_hitters(rows, flows)


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    flows_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "string(IF(id % 2 = 0, id % 480, id + 1000)) AS src_ip",
        "string(NULL) AS dst_ip",
    )
    rows = sketches.frequent_addresses({"lab": flows_df}).collect()
    assert len(rows) == 240
    assert_heavy_hitters(rows, [("lab", *row) for row in flows_df.collect()])
