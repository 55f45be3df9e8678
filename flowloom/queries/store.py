"""Jobs that populate, refresh, read and audit the day store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flowloom.operators import store_audit
from flowloom.operators.days import summarise_run, plan_ingest
from flowloom.operators.enrichment import classify
from flowloom.operators.features import preprocess
from flowloom.operators.reshaping import conform_to_schema
from flowloom.plans.ingest import import_store, ingest, reenrich_stale_days
from flowloom.queries.features import FEATURE_TYPES, ID_TYPES
from flowloom.schema import ADDRESS_TYPES, FLOW_TYPES
from flowloom.session import get_output_folder, scratch_folder
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import TableSource
from flowloom.sources.feature_files import write_features
from flowloom.sources.tables import (
    read_catalog,
    read_feeds,
    read_requested_days,
    read_table,
)
from flowloom.sources.versions import SnapshotTable


def _import_existing_store(spark: SparkSession, data_dir: str) -> DayStore:
    """Import the output of previous runs into a day store in a new scratch folder."""
    store = DayStore(spark, scratch_folder(spark, "day-store"))
    stored_flows, store_files = (
        read_table(spark, data_dir, name) for name in ("stored_flows", "store_files")
    )
    import_store(stored_flows, store_files, store)
    return store


def _ingest_days(
    store: DayStore, data_dir: str, days: Sequence[str], force: bool
) -> Sequence[str]:
    """Ingest the given days from the typed flows table and return the days written."""
    spark = store.spark
    flows = read_table(spark, data_dir, "flows")
    source = TableSource(flows, ["flow_id"], read_catalog(spark, data_dir))
    feeds = read_feeds(spark, data_dir)
    return ingest(days, source, feeds, store, force=force).written if days else ()


def _with_origin(
    flows: DataFrame, written: Sequence[str], default_origin: str
) -> DataFrame:
    origin = when(col("source_day").isin(*written), "written").otherwise(default_origin)
    leading_types = {"source_day": "string", "flow_id": "bigint", "origin": "string"}
    schema = ADDRESS_TYPES | leading_types | {"record_class": "string"} | FLOW_TYPES
    return conform_to_schema(flows.withColumn("origin", origin), schema)


def ingest_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested days, reusing complete ones and ingesting the rest where available."""
    store = _import_existing_store(spark, data_dir)
    days = read_requested_days(spark, data_dir)
    written = _ingest_days(store, data_dir, days, force=False)
    return _with_origin(store.read(days), written, "reused")


def force_refresh_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the requested days from the current feeds and flows, and return the full store."""
    store = _import_existing_store(spark, data_dir)
    written = _ingest_days(
        store, data_dir, read_requested_days(spark, data_dir), force=True
    )
    return _with_origin(store.read(), written, "kept")


def readdress_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich days where most attack sources are no longer listed, and return the full store."""
    store = _import_existing_store(spark, data_dir)
    written = reenrich_stale_days(store, read_feeds(spark, data_dir), ["flow_id"])
    return _with_origin(store.read(), written, "kept")


def read_day_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benign and attack flows, tagged by day, for the requested days that are complete."""
    flows = _import_existing_store(spark, data_dir).read(
        read_requested_days(spark, data_dir)
    )
    leading_types = ADDRESS_TYPES | {"flow_id": "bigint", "record_class": "string"}
    return conform_to_schema(
        flows, leading_types | FLOW_TYPES | {"source_day": "string"}
    )


def write_features_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the requested stored days together, write daily snapshots and read them back."""
    flows = _import_existing_store(spark, data_dir).read(
        read_requested_days(spark, data_dir)
    )
    passthrough_types = ADDRESS_TYPES | ID_TYPES
    snapshots = SnapshotTable(spark, get_output_folder(spark, output_dir, "features"))
    write_features(
        preprocess(flows.drop("record_class"), keep=list(passthrough_types)), snapshots
    )
    return conform_to_schema(snapshots.read(), passthrough_types | FEATURE_TYPES)


def export_class_split_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each day as separate benign and attack CSV datasets and read them back."""
    export_store = DayStore(
        spark, get_output_folder(spark, output_dir, "csv-export"), file_format="csv"
    )
    export_store.replace(classify(read_table(spark, data_dir, "flows")))
    return conform_to_schema(
        export_store.read(), ID_TYPES | {"record_class": "string"} | FLOW_TYPES
    )


def plan_day_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested days would be reused, written, rewritten or skipped (dry run)."""
    table_names = (
        "day_requests",
        "day_catalog",
        "flows",
        "stored_flows",
        "store_files",
    )
    return plan_ingest(*[read_table(spark, data_dir, name) for name in table_names])


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attack, benign and total rows per requested day in the catalog and for the full run."""
    days = set(read_requested_days(spark, data_dir)) & set(
        read_catalog(spark, data_dir)
    )
    flows = read_table(spark, data_dir, "flows")
    return summarise_run(flows.filter(col("source_day").isin(sorted(days))))


def audit_day_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored days for completeness, orphaned or misclassified rows and missing addresses."""
    stored_flows = read_table(spark, data_dir, "stored_flows")
    return store_audit.audit_days(
        stored_flows, read_table(spark, data_dir, "store_files")
    )


def audit_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored day's attack flows by the blocklist status of their source address."""
    stored_flows = read_table(spark, data_dir, "stored_flows")
    return store_audit.count_attacks_by_listing_status(
        stored_flows, read_feeds(spark, data_dir)
    )


def address_range_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of stored addresses across private and public ranges."""
    return store_audit.summarise_address_ranges(
        read_table(spark, data_dir, "stored_flows")
    )
