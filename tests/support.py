"""Helpers for building test tables and comparing results."""

import ipaddress
import math
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.operators.pools import index_pools
from flowloom.operators.sizing import local_table
from flowloom.queries.feeds_sql import ADDRESS_POOLS
from flowloom.sources.tables import TABLE_SCHEMAS

INF = math.inf
NAN = math.nan

# Disable broadcast joins and AQE partition coalescing so that small test tables exercise the
# large-table code paths.
LARGE_TABLE_CONF = {
    "spark.flowloom.broadcastLimitBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_tables(folder, tables):
    """Write every input table to Parquet from tuples or dicts; omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def _connect(data_dir, sql):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        # Parquet statistics exclude NaN, so load via Arrow instead of letting DuckDB scan the files.
        if path.stem in sql:
            connection.from_arrow(pq.read_table(path)).create(path.stem)
    return connection


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the rows."""
    return _connect(data_dir, sql).sql(sql).fetchall()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match, ignoring order and floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(table, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    relation = _connect(data_dir, sql).sql(sql)
    assert table.columns == relation.columns
    assert_same_rows(table.collect(), relation.fetchall())


def make_pools(spark, malicious_ips=(), benign_ips=()):
    """Build indexed address pools from the given IPs."""
    rows = [("malicious", ip) for ip in malicious_ips] + [
        ("benign", ip) for ip in benign_ips
    ]
    return index_pools(local_table(spark, rows, "kind string, ip string"))


def get_file_mtimes(folder):
    """Recursively map each file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(table):
    """Execute a DataFrame and return its final physical plan as a string."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def private_network(ip):
    """Return the RFC 1918 private network containing `ip`, or None."""
    networks = map(
        ipaddress.ip_network, ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]
    )
    return next(
        (network for network in networks if ipaddress.ip_address(ip) in network), None
    )


def read_pools(data_dir):
    """Return the set of IPs in each pool, as computed by the reference SQL."""
    rows = run_sql(ADDRESS_POOLS, data_dir)
    return {
        kind: {row[1] for row in rows if row[0] == kind}
        for kind in ("malicious", "benign")
    }


def assert_drawn_from_pools(rows, data_dir, private_count=None):
    """Assert that IPs match their record class's pools and respect the daily private IP limit."""
    pools = read_pools(data_dir)
    mixed_ips_by_day = defaultdict(set)
    for row in rows:
        mixed_ips_by_day[row.source_day].add(row.dst_ip)
        if row.record_class == "attack":
            assert row.src_ip in pools["malicious"]
        else:
            mixed_ips_by_day[row.source_day].add(row.src_ip)
    for day, row_count in Counter(row.source_day for row in rows).items():
        private_ips = mixed_ips_by_day[day] - pools["benign"]
        assert all(map(private_network, private_ips))
        assert len(private_ips) <= (private_count or min(row_count, 10_000))
