"""Versioned flow storage, partitioned by day and record class.

Layout: ``<root>/store_version=<id>/source_day=<day>/record_class=<class>/part-*``. One Spark job
writes any number of days, then a single commit atomically marks them complete for both classes.
Spark escapes partition values, so a day name cannot cause path traversal.
"""

from __future__ import annotations

import csv
import dataclasses
import io
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from flowloom.functions.csv_fields import cast_field
from flowloom.functions.values import FLOATING_TYPES, nan_as_null, quoted
from flowloom.operators.days import collect_day_counts, repartition_for_write
from flowloom.operators.reshaping import union_widened
from flowloom.operators.sizing import local_table
from flowloom.schema import RECORD_CLASSES
from flowloom.sources.filesystem import Folder
from flowloom.sources.versions import (
    CommitLog,
    new_version,
    restore_partition_columns,
    alias_long_values,
    replace_values,
    find_unused_versions,
)

PARTITION_COLUMNS = ("source_day", "record_class")

# Every Nth commit embeds a summary of all earlier commits, which bounds log replay for readers.
COMMITS_PER_SUMMARY = 32

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted CSV fields may contain line breaks. Multiline files are not splittable, so cap the
# number of rows per file.
_WRITE_OPTIONS = {"parquet": {}, "csv": {**CSV_DIALECT, "maxRecordsPerFile": 1_000_000}}
_READ_OPTIONS = {"parquet": {}, "csv": {**CSV_DIALECT, "multiLine": True}}


@dataclasses.dataclass(frozen=True)
class WriteEntry:
    """Metadata for the files written in one version.

    A write with a ``batch`` appends to its days; any other write overwrites them. A day is
    complete once any of its writes has ``completes`` set.
    """

    version: str
    file_format: str
    schema: str
    day_sizes: dict[str, int]
    batch: str | None = None
    completes: bool = True


@dataclasses.dataclass
class _StoreState:
    """Store state after replaying the first ``commits`` log records."""

    commits: int = 0
    writes_by_day: dict[str, list[WriteEntry]] = dataclasses.field(default_factory=dict)
    last_batches: dict[str, str] = dataclasses.field(default_factory=dict)

    def add(self, write: WriteEntry) -> None:
        for day in write.day_sizes:
            if write.batch is None or day not in self.writes_by_day:
                self.writes_by_day[day] = []
            self.writes_by_day[day].append(write)
        if write.batch is not None:
            self.last_batches[_get_stream_id(write.batch)] = write.batch


def _get_stream_id(batch: str) -> str:
    return batch.rsplit("/", 1)[0]


class DayStore:
    """A flow store in which each day is complete, open for streaming appends, or absent.

    ``file_format`` is 'parquet' or 'csv' and applies to new writes. Writes may differ in format
    and schema.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(
                f"Unknown file format {file_format!r}; use 'parquet' or 'csv'"
            )
        self.spark = spark
        self._root = Folder(spark, root)
        self._log = CommitLog(self._root)
        self._file_format = file_format
        self._seen = _StoreState()

    @property
    def path(self) -> str:
        """The root path of the store."""
        return self._root.path

    def day_sizes(self) -> dict[str, int]:
        """Return row counts per day, including open days, without scanning the data."""
        return {
            day: sum(write.day_sizes[day] for write in writes)
            for day, writes in self._contents().writes_by_day.items()
        }

    def complete_days(self) -> set[str]:
        """Return the days that were written in full, or appended to and then sealed."""
        by_day = self._contents().writes_by_day
        return {
            day
            for day, writes in by_day.items()
            if any(write.completes for write in writes)
        }

    def replace(
        self, flows: DataFrame, day_sizes: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite entire day partitions; see :meth:`stage` for the arguments."""
        self.commit(self.stage(flows, day_sizes))

    def append(
        self, flows: DataFrame, batch: str, day_sizes: Mapping[str, int] | None = None
    ) -> None:
        """Append a micro-batch, skipping it if ``batch`` is the stream's last committed batch.

        Batch IDs have the form ``<stream>/<number>``. Incomplete days stay open until they are
        sealed, so ingestion does not mistake a partially loaded day for a complete one.
        """
        if (
            day_sizes != {}
            and self._contents().last_batches.get(_get_stream_id(batch)) != batch
        ):
            write = self.stage(flows, day_sizes)
            self.commit(dataclasses.replace(write, batch=batch, completes=False))

    def seal(self, days: Iterable[str]) -> None:
        """Mark open days as complete and compact each into a few large files."""
        self._rewrite(set(days) - self.complete_days(), completes=True)

    def compact(self) -> None:
        """Compact the small files left by repeated appends. Open days stay open."""
        days = {
            day
            for day, writes in self._contents().writes_by_day.items()
            if len(writes) > 1
        }
        complete = self.complete_days()
        self._rewrite(days & complete, completes=True)
        self._rewrite(days - complete, completes=False)

    def stage(
        self, flows: DataFrame, day_sizes: Mapping[str, int] | None = None
    ) -> WriteEntry:
        """Write flows to a new version that stays invisible to readers until committed.

        ``flows`` must have ``source_day`` and ``record_class`` columns. Passing the row count
        per day as ``day_sizes`` avoids a count job. It may include empty days, which are then
        marked complete too.
        """
        day_sizes = collect_day_counts(flows) if day_sizes is None else dict(day_sizes)
        version = new_version()
        repartitioned = repartition_for_write(flows, day_sizes, PARTITION_COLUMNS)
        (
            replace_values(repartitioned, ["source_day"], alias_long_values(day_sizes))
            .write.format(self._file_format)
            .options(**_WRITE_OPTIONS[self._file_format])
            .partitionBy(*PARTITION_COLUMNS)
            .save(f"{self.path}/{version}")
        )
        if self._file_format == "csv":
            self._add_empty_classes(version, flows.columns)
        return WriteEntry(version, self._file_format, flows.schema.toDDL(), day_sizes)

    def commit(self, write: WriteEntry) -> None:
        """Atomically make all days of a staged write visible to readers."""
        record = dataclasses.asdict(write)
        state = self._contents()
        if state.commits % COMMITS_PER_SUMMARY == 0:
            active_writes = [
                {
                    **dataclasses.asdict(entry),
                    "day_sizes": {d: entry.day_sizes[d] for d in days},
                }
                for entry, days in self._current_writes()
            ]
            active_writes.sort(key=lambda entry: entry["batch"] is not None)
            record["earlier"] = {
                "writes": active_writes,
                "last_batches": state.last_batches,
            }
        self._log.append(record)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read both record classes for the given days (default: all), unioned by column name.

        Open days return the rows committed so far. Partitions of other days are not scanned.
        """
        paths: dict[tuple[str, str], list[str]] = defaultdict(list)
        aliases: dict[str, str] = {}
        for write, write_days in self._current_writes(days):
            folders = self._day_folders(write)
            aliases |= alias_long_values(write_days)
            non_empty_days = [day for day in write_days if write.day_sizes[day]]
            if missing := [day for day in non_empty_days if day not in folders]:
                raise FileNotFoundError(
                    f"{self.path} has lost the files of {missing}; refresh them"
                )
            paths[write.file_format, write.schema] += [
                folders[day] for day in non_empty_days
            ]
        if not paths:
            return local_table(self.spark, [], "source_day string, record_class string")
        scans = [
            self._scan(*layout, day_paths, aliases)
            for layout, day_paths in paths.items()
        ]
        return union_widened(scans)

    def unused_folders(self) -> list[str]:
        """List folders of overwritten days and uncommitted writes for a retention job to delete."""
        active_writes = self._current_writes()
        replaced_paths = [
            path
            for write, days in active_writes
            for day, path in self._day_folders(write).items()
            if day not in days
        ]
        active_versions = {write.version for write, _ in active_writes}
        return sorted(
            replaced_paths + find_unused_versions(self._root, active_versions)
        )

    def _rewrite(self, days: set[str], completes: bool) -> None:
        if row_counts := {
            day: count for day, count in self.day_sizes().items() if day in days
        }:
            write = self.stage(self.read(row_counts), row_counts)
            self.commit(dataclasses.replace(write, completes=completes))

    def _contents(self) -> _StoreState:
        """Replay new commits, no further back than the latest summary, and return the state."""
        commit_count, records = self._log.count(), []
        for commit_number in reversed(range(self._seen.commits, commit_count)):
            records.append(self._log.read(commit_number))
            if summary := records[-1].pop("earlier", None):
                self._seen = _StoreState()
                for write in summary["writes"]:
                    self._seen.add(WriteEntry(**write))
                self._seen.last_batches = summary["last_batches"]
                break
        for record in reversed(records):
            self._seen.add(WriteEntry(**record))
        self._seen.commits = commit_count
        return self._seen

    def _day_folders(self, write: WriteEntry) -> dict[str, str]:
        day_by_alias = {
            alias: day for day, alias in alias_long_values(write.day_sizes).items()
        }
        folders = self._root.partitions("source_day", write.version)
        return {day_by_alias.get(name, name): path for name, path in folders.items()}

    def _current_writes(
        self, days: Iterable[str] | None = None
    ) -> list[tuple[WriteEntry, list[str]]]:
        """Return (active write, matching days) pairs for the given days (default: all)."""
        by_day = self._contents().writes_by_day
        by_version: dict[str, tuple[WriteEntry, list[str]]] = {}
        for day in sorted(by_day if days is None else by_day.keys() & set(days)):
            for write in by_day[day]:
                by_version.setdefault(write.version, (write, []))[1].append(day)
        return list(by_version.values())

    def _add_empty_classes(self, version: str, columns: list[str]) -> None:
        """Write a header-only CSV for each empty class so external tools find both partitions."""
        header = io.StringIO()
        data_columns = [name for name in columns if name not in PARTITION_COLUMNS]
        csv.writer(header, lineterminator="\n").writerow(data_columns)
        for day_path in self._root.partitions("source_day", version).values():
            for record_class in RECORD_CLASSES:
                folder = f"{day_path.removeprefix(self.path + '/')}/record_class={record_class}"
                if not self._root.exists(folder):
                    self._root.create_text(
                        f"{folder}/part-empty.csv", header.getvalue()
                    )

    def _scan(
        self, file_format: str, ddl: str, paths: list[str], aliases: Mapping[str, str]
    ) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], ddl)
        schema = StructType.fromDDL(ddl)
        reader = self.spark.read.format(file_format).schema(schema)
        flows = reader.options(basePath=self.path, **_READ_OPTIONS[file_format]).load(
            paths
        )
        if file_format == "csv":
            flows = _missing_as_null(flows)
        return restore_partition_columns(flows, schema, PARTITION_COLUMNS, aliases)


def _missing_as_null(flows: DataFrame) -> DataFrame:
    """Convert NaN and missing-value tokens to null, matching how daily files are parsed."""
    expressions = {}
    for field in flows.schema:
        if isinstance(field.dataType, FLOATING_TYPES):
            expressions[field.name] = expr(nan_as_null(quoted(field.name)))
        elif (
            isinstance(field.dataType, StringType)
            and field.name not in PARTITION_COLUMNS
        ):
            expressions[field.name] = expr(cast_field(quoted(field.name), "string"))
    return flows.withColumns(expressions)
