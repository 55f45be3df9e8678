"""Inspect a day store and reconcile it against its source data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    when,
)

from flowloom.functions.addresses import is_private, is_valid
from flowloom.functions.hashing import keyed_hash
from flowloom.operators.label_reports import rank_labels
from flowloom.operators.pools import AddressPools
from flowloom.operators.reshaping import conform_to_schema
from flowloom.operators.sizing import look_up
from flowloom.schema import ADDRESS_TYPES, ATTACK, DEFAULT_SEED, FLOW_NAMES, FLOW_TYPES
from flowloom.session import checkpoint_as_parquet
from flowloom.sources.day_store import DayStore

logger = logging.getLogger(__name__)

_KEY_TYPES = {"source_day": "string", "line_no": "bigint"}
_STORED_TYPES = ADDRESS_TYPES | _KEY_TYPES | {"record_class": "string"} | FLOW_TYPES


@dataclass(frozen=True)
class VerificationResult:
    """Result of :func:`verify_store`.

    Attributes:
        by_label: Counts per class and label: ``flow_count``, ``day_count``, ``intact_flows``
            (match their source record) and ``well_addressed_flows`` (pass address validation).
        miscounted: The ``source_day``, ``line_no``, ``stored_copies`` and ``is_record`` of each
            missing or duplicated source record and each stored row with no source record.
    """

    by_label: DataFrame
    miscounted: DataFrame


def inspect_store(
    store: DayStore,
    top_labels: int = 100,
    preview_rows: int = 10,
    seed: int = DEFAULT_SEED,
) -> dict[str, object]:
    """Return a JSON-serializable summary of days, row counts, top labels and sampled flows."""
    flows = conform_to_schema(store.read(), _STORED_TYPES)
    day_sizes = store.day_sizes()
    preview_df = flows.select(*ADDRESS_TYPES, "label", *_KEY_TYPES)
    preview = preview_df.orderBy(keyed_hash(seed, "preview", *preview_df.columns)).take(
        preview_rows
    )
    top_label_rows = rank_labels(flows).take(top_labels)
    return {
        "total_rows": sum(day_sizes.values()),
        "rows_per_day": dict(sorted(day_sizes.items())),
        "open_days": sorted(day_sizes.keys() - store.complete_days()),
        "largest_labels": {row.label: row.flow_count for row in top_label_rows},
        "preview": [row.asDict() for row in preview],
    }


def verify_store(
    store: DayStore, records: DataFrame, pools: AddressPools
) -> VerificationResult:
    """Check every stored flow against the day files' typed ``records`` and the address pools.

    An attack's source address must be in the malicious pool; every other address must be private
    or in the benign pool. The store is not modified. Logs a warning if any record is missing,
    duplicated or unexpected.
    """
    join_keys = list(_KEY_TYPES)
    flow_struct = struct(*FLOW_NAMES)
    stored_df = _validate_addresses(
        conform_to_schema(store.read(), _STORED_TYPES), pools
    )
    stored_df = stored_df.select(
        *join_keys,
        "record_class",
        "label",
        "well_addressed",
        flow_struct.alias("found"),
    )
    expected_df = conform_to_schema(records, _KEY_TYPES | FLOW_TYPES).select(
        *join_keys, flow_struct.alias("expected")
    )
    comparison_df = checkpoint_as_parquet(
        stored_df.join(expected_df, join_keys, "full")
        .selectExpr(
            "*", "found <=> expected AS intact", "expected IS NOT NULL AS is_record"
        )
        .drop("found", "expected")
    )

    count_mismatches = (
        comparison_df.groupBy(*join_keys, "is_record")
        .agg(count("record_class").alias("stored_copies"))
        .filter("stored_copies != 1 OR NOT is_record")
    )
    missing_count, extra_count = count_mismatches.selectExpr(
        "count_if(stored_copies = 0)", "count_if(stored_copies > 0)"
    ).first()
    if missing_count or extra_count:
        logger.warning(
            "%s lacks %d records and holds %d too often",
            store.path,
            missing_count,
            extra_count,
        )

    by_label = (
        comparison_df.filter("record_class IS NOT NULL")
        .groupBy("record_class", "label")
        .agg(
            count("*").alias("flow_count"),
            count_distinct("source_day").alias("day_count"),
            count_if("intact").alias("intact_flows"),
            count_if("well_addressed").alias("well_addressed_flows"),
        )
    )
    return VerificationResult(by_label, count_mismatches)


def _validate_addresses(flows: DataFrame, pools: AddressPools) -> DataFrame:
    flows = flows.fillna("", list(ADDRESS_TYPES))
    flows = look_up(
        flows, pools.malicious.renamed(ip="src_ip", slot="blocked"), ["src_ip"]
    )
    for ip_column in ADDRESS_TYPES:
        flows = look_up(
            flows,
            pools.benign.renamed(ip=ip_column, slot=f"trusted_{ip_column}"),
            [ip_column],
        )

    def is_benign_or_private(ip_column: str) -> Column:
        return isnotnull(f"trusted_{ip_column}") | (
            is_valid(col(ip_column)) & is_private(col(ip_column))
        )

    is_valid_source = when(col("record_class") == ATTACK, isnotnull("blocked"))
    has_valid_addresses = is_valid_source.otherwise(
        is_benign_or_private("src_ip")
    ) & is_benign_or_private("dst_ip")
    return flows.withColumn("well_addressed", has_valid_addresses)
