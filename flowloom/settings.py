"""The settings of a data set build, kept in a TOML file; see ``examples/settings.toml``."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from flowloom.plans.ingest import DEFAULT_DAYS_PER_COMMIT
from flowloom.schema import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, POOL_KINDS
from flowloom.sources.feed_files import FeedFile


@dataclass(frozen=True)
class Settings:
    """Input paths, output paths and defaults for a build. Paths may be any URI Spark supports.

    Attributes:
        day_files: Folder containing the raw CSV files.
        output: Parent folder of ``store``, ``features`` and ``quarantine``.
        catalog: Mapping of day to file name.
        days: Days to build by default.
        feeds: Downloaded blocklists and allowlists.
        static_addresses: Manually configured addresses, keyed by 'malicious' or 'benign'.
        store_format: 'parquet' or 'csv'.
        infer_types: Infer the types of non-standard columns instead of reading them as strings.
        drop_repeated_headers: Drop header lines repeated within a file.
        days_per_commit: Number of days ingested per commit. An interrupted run loses at most
            this many.
        sample_size: Maximum number of rows in the feature table; 0 keeps all rows.
        write_features: Whether to write the feature table.
        leave_out: Stored columns to exclude from the features.
        keep_text: Extra string columns to retain in the features; the rest are dropped.
        seed: Random seed for address assignment and sampling.
    """

    day_files: str
    output: str
    catalog: Mapping[str, str]
    days: Sequence[str] = ()
    feeds: Sequence[FeedFile] = ()
    static_addresses: Mapping[str, Sequence[str]] = field(default_factory=dict)
    store_format: str = "parquet"
    infer_types: bool = True
    drop_repeated_headers: bool = False
    days_per_commit: int = DEFAULT_DAYS_PER_COMMIT
    sample_size: int = DEFAULT_SAMPLE_SIZE
    write_features: bool = True
    leave_out: Sequence[str] = ()
    keep_text: Sequence[str] = ()
    seed: int = DEFAULT_SEED


def load_settings(path: str | Path) -> Settings:
    """Load a settings file, rejecting unknown keys and pool kinds to catch typos."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        feeds = [
            FeedFile(name, **feed) for name, feed in config.pop("feeds", {}).items()
        ]
        settings = Settings(feeds=feeds, **config)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from None
    if unknown := {*(feed.kind for feed in feeds), *settings.static_addresses} - {
        *POOL_KINDS
    }:
        raise ValueError(
            f"{path}: unknown kinds {sorted(unknown)}; use one of {POOL_KINDS}"
        )
    return settings
