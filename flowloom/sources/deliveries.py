"""Sources of raw flows for the requested days: CSV files or a typed table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, posexplode

from flowloom.operators import csv_records
from flowloom.operators.csv_schemas import infer_columns, infer_extra_columns
from flowloom.operators.days import collect_day_counts, deduplicate_days
from flowloom.operators.sizing import SizedTable, collect_bounded, local_lookup
from flowloom.schema import FLOW_COLUMNS, LABEL_HEADER, CsvColumn
from flowloom.session import checkpoint, run_concurrently, scratch_folder
from flowloom.sources.day_store import DayStore
from flowloom.sources.text_lines import (
    read_numbered_parts,
    read_text_files,
    write_numbered_parts,
)

logger = logging.getLogger(__name__)

# Takes file names and returns the lines of those files, skipping any that do not exist.
LineReader = Callable[[Collection[str]], DataFrame]

# A set of file names and the shared schema used to parse those files.
Layout = tuple[set[str], Sequence[CsvColumn]]


class DayBatch(NamedTuple):
    """Raw flows with their ``source_day``, and the row count of each day found, even if 0."""

    flows: DataFrame
    day_sizes: Mapping[str, int]


class DaySource(Protocol):
    """Interface for sources that provide daily flows for ingestion."""

    @property
    def keys(self) -> Sequence[str]:
        """The key columns that identify a flow within its day; may be empty."""

    def deliver(self, days: Sequence[str]) -> Sequence[DayBatch]:
        """Return flows for the requested days that are available. Each day is in one batch."""


@dataclass(frozen=True)
class TableSource:
    """Source backed by a typed table. If ``catalog`` is set, only its days are available."""

    flows: DataFrame
    keys: Sequence[str] = ()
    catalog: Collection[str] | None = None

    def deliver(self, days: Sequence[str]) -> list[DayBatch]:
        """Return the flows for the requested days, omitting days with no rows."""
        known_days = [
            day for day in days if self.catalog is None or day in self.catalog
        ]
        flows = self.flows.filter(F.col("source_day").isin(known_days))
        return [DayBatch(flows, collect_day_counts(flows))]


def plain_file_reader(spark: SparkSession, root: str) -> LineReader:
    """Return a reader for day files stored as plain CSV under ``root``."""
    return lambda names: read_text_files(
        spark, {name: f"{root}/{name}" for name in names}
    )


def archived_line_reader(lines: DataFrame) -> LineReader:
    """Return a reader for day files archived in a table of lines."""
    return lambda names: lines.filter(F.col("file_name").isin(sorted(names)))


def restored_file_reader(lines: DataFrame) -> LineReader:
    """Return a reader that restores only the requested CSV files from ``lines`` and reads them."""

    def restore_and_read(names: Collection[str]) -> DataFrame:
        root = scratch_folder(lines.sparkSession, "day-files")
        write_numbered_parts(archived_line_reader(lines)(names), root)
        return read_numbered_parts(lines.sparkSession, root, names)

    return restore_and_read


def with_source_day(lines: DataFrame, catalog: Mapping[str, str]) -> DataFrame:
    """Add ``source_day`` by joining the catalog on file name, dropping rows of unlisted files."""
    day_lookup = local_lookup(
        lines.sparkSession, catalog.items(), "source_day string, file_name string"
    )
    return lines.join(day_lookup, "file_name")


class DayRecordCounts(NamedTuple):
    """Well-formed and malformed record counts per day, along with the malformed records."""

    day_sizes: dict[str, int]
    malformed_counts: dict[str, int]
    malformed: DataFrame


def count_day_records(
    checked_lines: DataFrame, headers: SizedTable, catalog: Mapping[str, str]
) -> DayRecordCounts:
    """Count records in a single pass for the catalogued days whose files have a header."""
    counts_by_error = checkpoint(csv_records.count_lines_by_error(checked_lines))
    rows = collect_bounded(csv_records.count_records(counts_by_error, headers), "files")
    counts_by_file = {row.file_name: row for row in rows}
    counts_by_day = {
        day: counts_by_file[name]
        for day, name in catalog.items()
        if name in counts_by_file
    }
    return DayRecordCounts(
        day_sizes={day: counts.records for day, counts in counts_by_day.items()},
        malformed_counts={
            day: counts.malformed for day, counts in counts_by_day.items()
        },
        malformed=csv_records.malformed(with_source_day(counts_by_error, catalog)),
    )


def header_names(headers: SizedTable) -> list[str]:
    """Return the distinct column names in the headers, ordered by earliest position, then name."""
    min_positions = (
        headers.table.select(posexplode("header")).groupBy("col").agg(F.min("pos"))
    )
    position_by_name = dict(collect_bounded(min_positions, "columns"))
    return sorted(position_by_name, key=lambda name: (position_by_name[name], name))


@dataclass(frozen=True)
class DayFiles:
    """The ``lines`` and ``headers`` of a set of day files; ``files`` maps each day to its file."""

    files: Mapping[str, str]
    lines: DataFrame
    headers: SizedTable
    drop_repeated_headers: bool

    def check(self, columns: Sequence[CsvColumn]) -> DataFrame:
        """Return the data lines checked against their headers, ready to parse into ``columns``."""
        rows = csv_records.check_data_lines(self.lines, self.headers, columns)
        return (
            rows.filter("line_text != header_line")
            if self.drop_repeated_headers
            else rows
        )

    def by_day(self, columns: Sequence[CsvColumn]) -> DataFrame:
        """Return the lines from :meth:`check` with a ``source_day`` column added."""
        return with_source_day(self.check(columns), self.files)


@dataclass(frozen=True)
class CsvSource:
    """Source backed by daily CSV files, each with its own header.

    Attributes:
        catalog: Maps each day to its file name, which cannot be derived from the day.
        read_lines: Function that reads the lines of the files.
        quarantine: Optional store for each day's malformed records. Their count is logged anyway.
        columns: Columns with known types. Values that do not match the type become null.
        infer_types: Infer the types of extra columns per file instead of reading them as strings.
        drop_repeated_headers: Drop lines that repeat the header. By default they are parsed as
            records and classified as attacks because of their label value.
    """

    catalog: Mapping[str, str]
    read_lines: LineReader
    quarantine: DayStore | None = None
    columns: Sequence[CsvColumn] = FLOW_COLUMNS
    infer_types: bool = False
    drop_repeated_headers: bool = False
    keys: ClassVar[Sequence[str]] = ("line_no",)

    def deliver(self, days: Sequence[str]) -> list[DayBatch]:
        """Return the classified flows for the requested days, with every column of their files.

        Files with conflicting column types go into separate batches, so a day's values
        never depend on which other days are read with it.
        """

        def resolve_layouts(day_files: DayFiles) -> list[Layout]:
            if self.infer_types:
                return _group_compatible_layouts(
                    infer_extra_columns(
                        day_files.lines, day_files.headers, self.columns
                    )
                )
            columns = csv_records.add_extra_columns(
                self.columns, header_names(day_files.headers)
            )
            return [(set(day_files.files.values()), columns)]

        day_files, day_sizes, layouts = self.open(days, resolve_layouts)
        batches = []
        for file_names, columns in layouts:
            batch_day_sizes = {
                day: count
                for day, count in day_sizes.items()
                if day_files.files[day] in file_names
            }
            batch_files = (
                replace(day_files, lines=self.read_lines(file_names))
                if len(layouts) > 1
                else day_files
            )
            flows = csv_records.parse_and_classify_flows(
                batch_files.by_day(columns), columns
            )
            batches.append(DayBatch(flows, batch_day_sizes))
        return batches

    def scan(self, days: Sequence[str], infer_all: bool = False) -> DataFrame:
        """Return the days' unclassified records, with all remaining fields in ``extra_fields``.

        With ``infer_all``, every column's type is inferred from its values across these files.
        """
        days = deduplicate_days(days)

        def resolve_columns(day_files: DayFiles) -> Sequence[CsvColumn]:
            return (
                infer_columns(day_files.lines, day_files.headers)
                if infer_all
                else self.columns
            )

        day_files, day_sizes, columns = self.open(days, resolve_columns)
        if skipped_days := [day for day in days if day not in day_sizes]:
            logger.warning("Skipping unknown or unavailable days: %s", skipped_days)
        return csv_records.parse_records(day_files.by_day(columns), columns).select(
            "source_day",
            "line_no",
            *csv_records.typed_columns(columns),
            csv_records.extra_fields(),
        )

    def open[Finding](
        self,
        days: Sequence[str],
        inspect_files: Callable[[DayFiles], Finding],
        label: str = LABEL_HEADER,
    ) -> tuple[DayFiles, dict[str, int], Finding]:
        """Return the days' files, the record count per day, and the result of ``inspect_files``.

        ``inspect_files`` runs concurrently with the count. Malformed records are quarantined if a
        store is configured, and a warning is logged for each file without a ``label`` column.
        """
        files = {day: self.catalog[day] for day in days if day in self.catalog}
        lines = self.read_lines(set(files.values()))
        day_files = DayFiles(
            files,
            lines,
            csv_records.extract_file_headers(lines),
            self.drop_repeated_headers,
        )

        def count_and_quarantine() -> dict[str, int]:
            record_counts = count_day_records(
                day_files.check(columns=()), day_files.headers, files
            )
            self._set_aside(record_counts.malformed, record_counts.malformed_counts)
            return record_counts.day_sizes

        def warn_of_missing_labels() -> None:
            unlabelled_files = day_files.headers.table.filter(
                ~array_contains("header", label)
            )
            for row in sorted(
                collect_bounded(unlabelled_files.select("file_name"), "files")
            ):
                logger.warning(
                    "%s has no %r column, so its flows count as benign", *row, label
                )

        tasks = (
            count_and_quarantine,
            partial(inspect_files, day_files),
            warn_of_missing_labels,
        )
        day_sizes, inspection_result, _ = run_concurrently(lines.sparkSession, *tasks)
        return day_files, day_sizes, inspection_result

    def _set_aside(self, malformed: DataFrame, counts: Mapping[str, int]) -> None:
        """Overwrite the days' quarantined records, clearing days whose file has been repaired."""
        if any(counts.values()):
            logger.warning("Setting %d malformed records aside", sum(counts.values()))
        if self.quarantine is not None:
            previous_counts = self.quarantine.day_sizes()
            if updated_counts := {
                day: count
                for day, count in counts.items()
                if count or previous_counts.get(day)
            }:
                self.quarantine.replace(malformed, updated_counts)


def _group_compatible_layouts(
    columns_by_file: Mapping[str, Sequence[CsvColumn]],
) -> list[Layout]:
    """Group files whose shared columns have identical definitions, so they can be read together."""
    groups: list[tuple[set[str], dict[str, CsvColumn]]] = []
    for file_name, columns in columns_by_file.items():
        compatible_groups = (
            g for g in groups if all(g[1].get(col.name, col) == col for col in columns)
        )
        if (group := next(compatible_groups, None)) is None:
            groups.append(group := (set(), {}))
        group[0].add(file_name)
        group[1].update((column.name, column) for column in columns)
    return [(file_names, list(columns.values())) for file_names, columns in groups]
