"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.feeds import Feeds
from flowloom.operators.sizing import collect_bounded
from flowloom.schema import FLOW_COLUMNS

_FLOW_FIELDS = ", ".join(f"{column.name} {column.type}" for column in FLOW_COLUMNS)
_RECORDED_FIELDS = (
    "source_day string, started_at timestamp_ntz, src_ip string, src_port bigint, "
    "dst_ip string, dst_port bigint, protocol bigint, flow_duration bigint, "
    "fwd_pkts bigint, bwd_pkts bigint, flow_byts_s double, label string"
)

TABLE_SCHEMAS = {
    "flows": f"flow_id bigint, source_day string, {_FLOW_FIELDS}",
    "flow_csv_lines": "file_name string, line_no bigint, line_text string",
    "day_catalog": "source_day string, file_name string",
    "day_requests": "request_no bigint, source_day string",
    "stored_flows": (
        "flow_id bigint, source_day string, record_class string, src_ip string, dst_ip string, "
        f"{_FLOW_FIELDS}"
    ),
    "store_files": "source_day string, record_class string, written_at timestamp_ntz",
    "lab_flows": _RECORDED_FIELDS,
    "campus_flows": f"flow_id bigint, {_RECORDED_FIELDS}",
    "feed_registry": "feed_name string, kind string, feed_url string, enabled boolean",
    "feed_fetches": "fetch_id bigint, feed_name string, fetched_at timestamp_ntz, http_status int",
    "feed_lines": "fetch_id bigint, line_no bigint, raw_line binary",
    "static_addresses": "kind string, ip string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the feed tables used to build address pools."""
    return Feeds(
        registry=read_table(spark, data_dir, "feed_registry"),
        fetches=read_table(spark, data_dir, "feed_fetches"),
        lines=read_table(spark, data_dir, "feed_lines"),
        static_addresses=read_table(spark, data_dir, "static_addresses"),
    )


def read_requested_days(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the distinct requested days, ordered by first request."""
    requests = (
        read_table(spark, data_dir, "day_requests")
        .groupBy("source_day")
        .min("request_no")
    )
    first_requests = dict(collect_bounded(requests, "requested days"))
    return sorted(first_requests, key=first_requests.get)


def read_catalog(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the day catalog as a mapping of day to file name."""
    return dict(
        collect_bounded(read_table(spark, data_dir, "day_catalog"), "catalogued days")
    )
