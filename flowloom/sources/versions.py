"""Versioned storage that replaces data without deleting files.

Each write goes to a new ``store_version=<id>`` directory and becomes visible only once a small
commit record references it. A job that fails midway therefore has no effect on readers, readers
never see a mix of old and new files, and no day name or mistyped path can cause a delete.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from flowloom.functions.values import quoted
from flowloom.sources.filesystem import Folder

VERSION_COLUMN = "store_version"

# File systems limit names to 255 bytes, and a partition directory name also includes the column name.
_MAX_PARTITION_VALUE_LENGTH = 200


class CommitLog:
    """Sequentially numbered JSON commit records in ``<root>/_commits``. Single writer only."""

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._known = 0

    def count(self) -> int:
        """Return the number of commits, using exponential search to avoid a directory listing."""
        stride = 1
        while stride:
            if self._root.exists(self._name(self._known + stride - 1)):
                self._known, stride = self._known + stride, 2 * stride
            else:
                stride //= 2
        return self._known

    def read(self, index: int) -> dict[str, Any]:
        """Return the commit record at the given zero-based index."""
        return self._root.read_json(self._name(index))

    def append(self, record: dict[str, Any]) -> None:
        """Append a commit record to the log."""
        self._root.create_json(self._name(self.count()), record)

    @staticmethod
    def _name(index: int) -> str:
        return f"_commits/{index:08d}.json"


def alias_long_values(values: Iterable[str]) -> dict[str, str]:
    """Map each value that is too long for a partition directory name to a hashed alias."""
    return {
        value: f"{value[:16]}~{hashlib.sha256(value.encode()).hexdigest()}"
        for value in values
        if len(quote(value, safe="")) > _MAX_PARTITION_VALUE_LENGTH
    }


def replace_values(
    table: DataFrame, columns: Sequence[str], replacements: Mapping[str, str]
) -> DataFrame:
    """Apply ``replacements`` to the values of the given string columns."""
    return (
        table.replace(dict(replacements), subset=list(columns))
        if replacements
        else table
    )


def new_version() -> str:
    """Generate a unique version directory name."""
    return f"{VERSION_COLUMN}=v{uuid.uuid4().hex}"


def find_unused_versions(root: Folder, active_versions: set[str]) -> list[str]:
    """Return the paths of the version directories that are not in ``active_versions``."""
    versions = {
        name for name in root.entries() if name.startswith(f"{VERSION_COLUMN}=")
    }
    return [f"{root.path}/{name}" for name in sorted(versions - active_versions)]


def restore_partition_columns(
    table: DataFrame,
    schema: StructType,
    folders: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Restore the original order and values of string partition columns.

    Partitioning moves these columns last and turns '' into null. ``aliases`` is the
    :func:`alias_long_values` mapping that was used to write long values.
    """
    filled_df = table.withColumns(
        {name: coalesce(quoted(name), lit("")) for name in folders}
    )
    values_by_alias = {alias: value for value, alias in aliases.items()}
    return replace_values(filled_df, folders, values_by_alias).selectExpr(
        *map(quoted, schema.names)
    )


class SnapshotTable:
    """A Parquet table that each write atomically replaces with a full snapshot."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = Folder(spark, root)
        self._log = CommitLog(self._root)

    def versions(self) -> int:
        """Return the number of published snapshots."""
        return self._log.count()

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return self.versions() > 0

    def publish(
        self,
        table: DataFrame,
        *,
        folders: Sequence[str] = (),
        folder_values: Iterable[str] = (),
        attach: Callable[[str], object] | None = None,
    ) -> str:
        """Commit ``table`` as the current snapshot and return its directory.

        ``folders`` are non-null string partition columns; list their ``folder_values`` if any may
        be very long. ``attach`` is called with the new directory before the commit to add
        underscore-prefixed subdirectories, so readers never see the rows without them.
        """
        version = new_version()
        aliases = alias_long_values(folder_values)
        path = f"{self._root.path}/{version}"
        replace_values(table, folders, aliases).write.partitionBy(*folders).parquet(
            path
        )
        if attach is not None:
            attach(path)
        layout = {"schema": table.schema.jsonValue(), "folders": list(folders)}
        self._log.append({"version": version, **layout, "stand_ins": aliases})
        return path

    def current_folder(self) -> str:
        """Return the directory of the current snapshot and its attachments."""
        return f"{self._root.path}/{self._latest()['version']}"

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        commit = self._latest()
        schema = StructType.fromJson(commit["schema"])
        df = self._spark.read.schema(schema).parquet(
            f"{self._root.path}/{commit['version']}"
        )
        return restore_partition_columns(
            df, schema, commit["folders"], commit.get("stand_ins", {})
        )

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, which a retention job may remove."""
        active_versions = {self._latest()["version"]} if self.exists() else set()
        return find_unused_versions(self._root, active_versions)

    def _latest(self) -> dict[str, Any]:
        if not (count := self._log.count()):
            raise FileNotFoundError(f"Nothing has been published in {self._root.path}")
        return self._log.read(count - 1)
