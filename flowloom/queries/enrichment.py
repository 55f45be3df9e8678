"""Jobs that enrich flows with addresses sampled from the pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.enrichment import enrich
from flowloom.operators.label_reports import count_sources_per_label
from flowloom.operators.pools import build_pools, mixed_pools
from flowloom.operators.sampling import sample_exact
from flowloom.schema import ADDRESS_NAMES, FLOW_NAMES
from flowloom.sources.tables import read_feeds, read_table

ENRICHED_COLUMNS = (
    *ADDRESS_NAMES,
    "flow_id",
    "source_day",
    "record_class",
    *FLOW_NAMES,
)
PREVIEW_ROWS = 10


def enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flow and assign source and destination addresses based on its class."""
    pools = build_pools(read_feeds(spark, data_dir))
    flows = read_table(spark, data_dir, "flows")
    return enrich(flows, pools, ["flow_id"]).select(*ENRICHED_COLUMNS)


def replace_lab_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pool addresses to the lab flows, which have no key, to remove the lab's topology."""
    lab_flows = read_table(spark, data_dir, "lab_flows")
    leading_columns = [*ADDRESS_NAMES, "source_day", "record_class"]
    enriched_df = enrich(lab_flows, build_pools(read_feeds(spark, data_dir)))
    return enriched_df.select(
        *leading_columns,
        *[name for name in lab_flows.columns if name not in leading_columns],
    )


def build_mixed_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's pool of trusted public and random private addresses."""
    pools = build_pools(read_feeds(spark, data_dir))
    return mixed_pools(read_table(spark, data_dir, "flows"), pools)


def label_address_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and distinct source addresses per label after enrichment."""
    return count_sources_per_label(enrich_flows(spark, data_dir))


def preview_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample ten stored flows with their addresses and label for manual inspection."""
    stored_df = read_table(spark, data_dir, "stored_flows").select(
        "flow_id", *ADDRESS_NAMES, "label"
    )
    return sample_exact(stored_df, PREVIEW_ROWS, ["flow_id"])
