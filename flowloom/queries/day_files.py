"""Jobs that read the raw day files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.csv_records import extract_file_headers
from flowloom.operators.csv_schemas import infer_file_schemas, merge_schemas
from flowloom.operators.pools import build_pools
from flowloom.operators.reshaping import conform_to_schema
from flowloom.plans.dataset import build_dataset
from flowloom.plans.ingest import ingest
from flowloom.plans.inspection import inspect_store, verify_store
from flowloom.plans.publishing import publish_capture, read_published
from flowloom.plans.validation import load_with_quarantine
from flowloom.queries.features import FEATURE_TYPES
from flowloom.schema import ADDRESS_TYPES, FLOW_TYPES
from flowloom.session import get_output_folder
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import (
    CsvSource,
    archived_line_reader,
    restored_file_reader,
)
from flowloom.sources.tables import (
    read_catalog,
    read_feeds,
    read_requested_days,
    read_table,
)
from flowloom.sources.versions import SnapshotTable

logger = logging.getLogger(__name__)

_LINE_KEY_TYPES = {"source_day": "string", "line_no": "bigint"}


def _restored_csv_source(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CsvSource:
    """Create a source that restores the requested days to CSV files and reads them."""
    file_reader = restored_file_reader(read_table(spark, data_dir, "flow_csv_lines"))
    quarantine = DayStore(spark, get_output_folder(spark, output_dir, "quarantine"))
    return CsvSource(read_catalog(spark, data_dir), file_reader, quarantine)


def _archived_csv_source(spark: SparkSession, data_dir: str) -> CsvSource:
    line_reader = archived_line_reader(read_table(spark, data_dir, "flow_csv_lines"))
    return CsvSource(read_catalog(spark, data_dir), line_reader)


def build_dataset_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, building the day store and feature table from feeds and day files."""
    dataset = build_dataset(
        read_requested_days(spark, data_dir),
        _restored_csv_source(spark, data_dir, output_dir),
        read_feeds(spark, data_dir),
        DayStore(spark, get_output_folder(spark, output_dir, "day-store")),
        feature_table=SnapshotTable(
            spark, get_output_folder(spark, output_dir, "features")
        ),
    )
    return conform_to_schema(
        dataset.features, ADDRESS_TYPES | _LINE_KEY_TYPES | FEATURE_TYPES
    )


def ingest_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the requested day files with address enrichment and return their stored flows."""
    result = ingest(
        read_requested_days(spark, data_dir),
        _restored_csv_source(spark, data_dir, output_dir),
        read_feeds(spark, data_dir),
        DayStore(spark, get_output_folder(spark, output_dir, "day-store")),
    )
    schema = ADDRESS_TYPES | _LINE_KEY_TYPES | {"record_class": "string"} | FLOW_TYPES
    return conform_to_schema(result.flows, schema)


def verify_built_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a day store and count the flows that pass value and address checks, per label."""
    days = read_requested_days(spark, data_dir)
    pools = build_pools(read_feeds(spark, data_dir))
    store = DayStore(spark, get_output_folder(spark, output_dir, "day-store"))
    ingest(days, _restored_csv_source(spark, data_dir, output_dir), pools, store)
    logger.info("The store holds: %s", inspect_store(store))
    return verify_store(
        store, _archived_csv_source(spark, data_dir).scan(days), pools
    ).by_label


def publish_capture_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched days as CSV with their original column names and read them back."""
    days = read_requested_days(spark, data_dir)
    root = get_output_folder(spark, output_dir, "capture")
    source = _restored_csv_source(spark, data_dir, output_dir)
    publish_capture(days, source, build_pools(read_feeds(spark, data_dir)), root)
    return read_published(spark, root)


def scan_selected_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the requested days into one typed DataFrame, even if their file headers differ."""
    days = read_requested_days(spark, data_dir)
    return _restored_csv_source(spark, data_dir, output_dir).scan(days)


def csv_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the requested day files, inferring their types from the data."""
    days = read_requested_days(spark, data_dir)
    return _archived_csv_source(spark, data_dir).scan(days, infer_all=True)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each day file's schema from all its values, with and without repeated headers."""
    lines = read_table(spark, data_dir, "flow_csv_lines")
    return infer_file_schemas(lines, extract_file_headers(lines))


def unite_day_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas of all day files and report missing columns and type changes."""
    lines = read_table(spark, data_dir, "flow_csv_lines")
    return merge_schemas(lines, extract_file_headers(lines))


def validate_flow_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strictly validate all day files and return the quarantined lines with rejection reasons."""
    lines = read_table(spark, data_dir, "flow_csv_lines")
    return load_with_quarantine(
        lines, get_output_folder(spark, output_dir, "strict-load")
    ).rejected
