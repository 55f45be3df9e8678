"""End-to-end pipeline that builds the day store and feature table from feeds and raw flows."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowloom.operators.features import fit_transform
from flowloom.operators.feeds import Feeds
from flowloom.operators.sampling import check_sample_size
from flowloom.plans.ingest import DEFAULT_DAYS_PER_COMMIT, IngestResult, ingest
from flowloom.schema import (
    ADDRESS_NAMES,
    CAPTURE_NAMES,
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_SEED,
    FLOW_NAMES,
)
from flowloom.sources.day_store import DayStore
from flowloom.sources.deliveries import DaySource
from flowloom.sources.feature_files import write_features
from flowloom.sources.versions import SnapshotTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """Result of :func:`build_dataset`. ``features_path`` is None if no features were written."""

    ingested: IngestResult
    features: DataFrame
    preprocessed_rows: int
    features_path: str | None

    def summary(self) -> dict[str, object]:
        """Return the run's days, row counts and output path as a JSON-serializable dict."""
        return {
            "written_days": list(self.ingested.written),
            "reused_days": list(self.ingested.reused),
            "skipped_days": list(self.ingested.skipped),
            "total_rows": self.ingested.total_rows,
            "preprocessed_rows": self.preprocessed_rows,
            "features_path": self.features_path,
        }


def build_dataset(
    days: Iterable[str] | None,
    source: DaySource,
    feeds: Feeds,
    store: DayStore,
    *,
    force: bool = False,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    feature_table: SnapshotTable | None = None,
    leave_out: Collection[str] = (),
    keep_text: Collection[str] = (),
    seed: int = DEFAULT_SEED,
    days_per_commit: int = DEFAULT_DAYS_PER_COMMIT,
) -> Dataset:
    """Build the address pools, ingest the requested days and preprocess them as one dataset.

    Args:
        days: Days to ingest. Must not be empty.
        source: Source of the raw flows.
        feeds: Feeds used to build the address pools.
        store: Store that persists enriched flows between runs.
        force: Recompute days that are already in the store.
        sample_size: Maximum number of rows in the feature table; None or 0 disables sampling.
        feature_table: Output table for the features, partitioned by day. None skips the write.
        leave_out: Stored columns to exclude from the features.
        keep_text: Extra string columns to keep. The rest are dropped because they often leak the
            label or contain the capture's original addresses. The store keeps all columns.
        seed: Random seed for address assignment and sampling.
        days_per_commit: Number of days to ingest per batch.
    """
    check_sample_size(sample_size)
    ingested = ingest(
        days,
        source,
        feeds,
        store,
        force=force,
        seed=seed,
        days_per_commit=days_per_commit,
    )
    # Drop record_class to prevent label leakage.
    flows = ingested.flows.drop("record_class", *leave_out)
    allowed_columns = {
        "source_day",
        *source.keys,
        *ADDRESS_NAMES,
        *FLOW_NAMES,
        *CAPTURE_NAMES,
        *keep_text,
    }
    if extra_text_columns := [
        name
        for name, dtype in flows.dtypes
        if dtype == "string" and name not in allowed_columns
    ]:
        logger.warning(
            "Leaving extra text columns out of the features: %s", extra_text_columns
        )
    features, fit = fit_transform(
        flows.drop(*extra_text_columns),
        sample_size=sample_size,
        keys=["source_day", *source.keys] if source.keys else (),
        keep=["source_day", *ADDRESS_NAMES],
        seed=seed,
        row_count=ingested.total_rows,
    )
    path = None
    if feature_table is not None:
        path = write_features(features, feature_table, fit)
        features = feature_table.read()
    preprocessed_rows = min(ingested.total_rows, sample_size or ingested.total_rows)
    dataset = Dataset(ingested, features, preprocessed_rows, path)
    logger.info("Built the data set: %s", dataset.summary())
    return dataset
