"""Publish enriched days as CSV that is compatible with readers of the original capture files.

Layout: ``<root>/source_day=<day>/record_class=<class>/share=<n>/part-*``. Every part file starts
with a header: the two address columns, then the remaining columns with their original names and
order. Values keep their original text. Each day's ``_columns.json`` lists the columns and their
inferred types; it is written last and serves as the day's completion marker.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from flowloom.functions.csv_fields import is_missing, quote_if_needed
from flowloom.functions.labels import record_class
from flowloom.operators.csv_records import parse_records, typed_columns
from flowloom.operators.csv_schemas import infer_file_schemas
from flowloom.operators.days import WritePlan, deduplicate_days
from flowloom.operators.enrichment import enrich
from flowloom.operators.pools import AddressPools
from flowloom.operators.sizing import collect_bounded, local_lookup, local_table
from flowloom.schema import (
    BENIGN,
    CAPTURE_NAMES,
    DEFAULT_SEED,
    RECORD_CLASSES,
    CsvColumn,
    FlowNames,
)
from flowloom.sources.day_store import CSV_DIALECT, PARTITION_COLUMNS
from flowloom.sources.deliveries import CsvSource, DayFiles
from flowloom.sources.filesystem import Folder
from flowloom.sources.versions import alias_long_values, replace_values

COLUMNS_FILE = "_columns.json"

_LINE_SCHEMA = "source_day string, record_class string, line_no bigint, line string"
_LAYOUT_SCHEMA = (
    "folder_day string, source_day string, names array<string>, types array<string>"
)
_PUBLISHED_SCHEMA = (
    "source_day string, record_class string, src_ip string, dst_ip string, "
    "column_names array<string>, field_values array<string>, column_types array<string>"
)


def publish_capture(
    days: Iterable[str] | None,
    source: CsvSource,
    pools: AddressPools,
    root: str,
    *,
    names: FlowNames = CAPTURE_NAMES,
    seed: int = DEFAULT_SEED,
) -> dict[str, int]:
    """Write enriched day files to the new directory ``root`` and return the row count per day.

    ``names`` holds the header names of the label and address columns. Records, classes and
    addresses match those of an ingest with the same seed. Missing-value tokens and absent fields
    are written as empty strings. A single job writes all days, even if their headers differ.
    """

    def infer_columns(day_files: DayFiles) -> dict[str, list]:
        schemas = infer_file_schemas(day_files.lines, day_files.headers)
        type_column = "clean_type" if source.drop_repeated_headers else "inferred_type"
        columns_df = schemas.selectExpr(
            "file_name", "column_no - 1", "column_name", type_column
        )
        columns = defaultdict(list)
        for file_name, position, name, sql_type in sorted(
            collect_bounded(columns_df, "columns")
        ):
            if name not in (names.source, names.destination):
                columns[file_name].append((position, name, sql_type))
        return columns

    day_files, day_sizes, columns = source.open(
        deduplicate_days(days), infer_columns, names.label
    )
    spark = day_files.lines.sparkSession
    address_columns = [(names.source, "string"), (names.destination, "string")]
    layouts = {
        day: address_columns + [c[1:] for c in columns[day_files.files[day]]]
        for day in day_sizes
    }
    positions = {
        day: [column[0] for column in columns[day_files.files[day]]]
        for day in day_sizes
    }

    records = _format_records(day_files, positions, names.label)
    lines = enrich(
        records, pools, source.keys, seed=seed, day_sizes=day_sizes
    ).selectExpr(
        *PARTITION_COLUMNS,
        "line_no",
        f"concat_ws(',', {quote_if_needed('src_ip')}, {quote_if_needed('dst_ip')}, rest) AS line",
    )
    _write_lines(lines, layouts, day_sizes, root)

    folder = Folder(spark, root)
    day_aliases = alias_long_values(day_sizes)
    paths = folder.partitions("source_day")
    for day, layout in layouts.items():
        metadata = {"source_day": day, "rows": day_sizes[day], "columns": layout}
        Folder(spark, paths[day_aliases.get(day, day)]).create_json(
            COLUMNS_FILE, metadata
        )
    return day_sizes


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the complete days written by :func:`publish_capture`, one row per record.

    ``column_names`` is the day's full header. ``field_values`` and ``column_types`` exclude the
    two leading address columns.
    """
    days_by_column_count = defaultdict(list)
    for partition_value, path in Folder(spark, root).partitions("source_day").items():
        if (folder := Folder(spark, path)).exists(COLUMNS_FILE):
            metadata = folder.read_json(COLUMNS_FILE)
            names, types = map(list, zip(*metadata["columns"]))
            days_by_column_count[len(names)].append(
                (path, (partition_value, metadata["source_day"], names, types[2:]))
            )

    def read_partitions(
        column_count: int, paths: Sequence[str], layouts: Sequence[tuple]
    ) -> DataFrame:
        fields = [f"field_{position}" for position in range(column_count)]
        schema = ", ".join(f"{name} string" for name in [*fields, *PARTITION_COLUMNS])
        options = CSV_DIALECT | {"header": False, "multiLine": True, "basePath": root}
        values_sql = ", ".join(f"coalesce({field}, '')" for field in fields)
        raw_df = spark.read.schema(schema).options(**options).csv(list(paths))
        lines = raw_df.selectExpr(
            "coalesce(source_day, '') AS folder_day",
            "record_class",
            f"array({values_sql}) AS fields",
        ).join(local_lookup(spark, layouts, _LAYOUT_SCHEMA), "folder_day")
        other_fields_sql = f"slice(fields, 3, {column_count})"
        return lines.filter("fields != names").selectExpr(
            *PARTITION_COLUMNS,
            "fields[0]",
            "fields[1]",
            "names",
            other_fields_sql,
            "types",
        )

    dfs = [
        read_partitions(column_count, *zip(*days))
        for column_count, days in days_by_column_count.items()
    ]
    return reduce(DataFrame.union, dfs, local_table(spark, [], _PUBLISHED_SCHEMA))


def _format_records(
    day_files: DayFiles, positions: Mapping[str, Sequence[int]], label_header: str
) -> DataFrame:
    """Classify each record and CSV-encode the fields at its day's ``positions`` into ``rest``."""
    label_column = [CsvColumn("label", label_header, "string")]
    spark = day_files.lines.sparkSession
    positions_df = local_lookup(
        spark, positions.items(), "source_day string, kept array<int>"
    )
    [label_value] = typed_columns(label_column)
    has_label_column = expr("positions[0] >= 0")
    fields_sql = "transform(kept, position -> get(fields, position))"
    encoded_field_sql = f"IF({is_missing('field')}, '', {quote_if_needed('field')})"
    return (
        parse_records(day_files.by_day(label_column), label_column)
        .join(positions_df, "source_day")
        .withColumn("label", label_value)
        .withColumn(
            "record_class", when(has_label_column, record_class()).otherwise(BENIGN)
        )
        .selectExpr(
            *PARTITION_COLUMNS,
            "line_no",
            f"transform({fields_sql}, field -> {encoded_field_sql}) AS rest",
        )
    )


def _write_lines(
    lines: DataFrame,
    layouts: Mapping[str, list[tuple]],
    day_sizes: Mapping[str, int],
    root: str,
) -> None:
    """Write one file per day, class and shard (``share``), each starting with the day's header."""
    spark = lines.sparkSession
    plan = WritePlan.of(spark, day_sizes)
    header_rows = [
        (day, name, None, _format_header(layouts[day]))
        for day in layouts
        for name in RECORD_CLASSES
    ]
    headers = local_table(spark, header_rows, _LINE_SCHEMA)
    headers = headers.withColumn("share", explode(sequence(lit(0), plan.of_day() - 1)))
    sharded_df = lines.withColumn(
        "share", pmod(F.hash("line_no"), plan.of_day())
    ).union(headers)
    partition_columns = [*PARTITION_COLUMNS, "share"]
    (
        replace_values(sharded_df, ["source_day"], alias_long_values(day_sizes))
        .repartition(plan.tasks, *partition_columns)
        .sortWithinPartitions(*partition_columns, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(root, lineSep=CSV_DIALECT["lineSep"])
    )


def _format_header(layout: Sequence[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(name for name, _ in layout)
    return buffer.getvalue().removesuffix("\r\n")
