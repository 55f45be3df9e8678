"""Infer the schemas of daily CSV files from all their values.

Each value sets one bit for the narrowest type that it fits. A column's bits are combined with
bitwise OR, within or across files, and the bitmask maps to the narrowest type that fits all values.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr

from flowloom.functions.csv_fields import is_missing, cast_field
from flowloom.operators.csv_records import (
    add_extra_columns,
    parse_records,
    check_data_lines,
)
from flowloom.operators.sizing import SizedTable, collect_bounded
from flowloom.schema import FLOW_COLUMNS, LABEL_HEADER, CsvColumn

logger = logging.getLogger(__name__)

_BIGINT, _DOUBLE, _BOOLEAN, _STRING = 1, 2, 4, 8


def _type_bit(field: str) -> Column:
    return expr(f"""CASE WHEN {is_missing(field)} THEN 0
                 WHEN {cast_field(field, "bigint")} IS NOT NULL THEN {_BIGINT}
                 WHEN {cast_field(field, "double")} IS NOT NULL THEN {_DOUBLE}
                 WHEN {cast_field(field, "boolean")} IS NOT NULL THEN {_BOOLEAN}
                 ELSE {_STRING} END""")


def _type_name(bits: str) -> Column:
    return expr(f"""CASE WHEN {bits} = {_BIGINT} THEN 'bigint'
                 WHEN {bits} <= {_BIGINT | _DOUBLE} THEN 'double'
                 WHEN {bits} = {_BOOLEAN} THEN 'boolean'
                 ELSE 'string' END""")


def _collect_column_stats(lines: DataFrame, headers: SizedTable) -> DataFrame:
    """Compute type bitmasks and counts per file and column; 'clean' stats skip repeated headers."""
    type_counts = (
        parse_records(check_data_lines(lines, headers, columns=()), columns=())
        .selectExpr("file_name", "line_text != header_line AS clean", "fields")
        .selectExpr("file_name", "clean", "posexplode(fields) AS (position, field)")
        .withColumn("bit", _type_bit("field"))
        .groupBy("file_name", "position", "clean", "bit")
        .count()
    )
    header_columns = headers.table.selectExpr(
        "file_name", "posexplode(header) AS (position, column_name)"
    )
    aggregates = {
        "bits": "bit_or(bit)",
        "fields": "sum(count)",
        "filled": "sum(count) FILTER (WHERE bit != 0)",
        "clean_bits": "bit_or(bit) FILTER (WHERE clean)",
        "clean_fields": "sum(count) FILTER (WHERE clean)",
        "clean_filled": "sum(count) FILTER (WHERE clean AND bit != 0)",
    }
    # Every record has a first field, so the highest per-column count is the file's record count.
    file_window = Window.partitionBy("file_name")
    return (
        header_columns.join(type_counts, ["file_name", "position"], "left")
        .groupBy("file_name", "position", "column_name")
        .agg(
            *[expr(f"coalesce({sql}, 0) AS {name}") for name, sql in aggregates.items()]
        )
        .withColumn("records", F.max("fields").over(file_window))
        .withColumn("clean_records", F.max("clean_fields").over(file_window))
    )


def infer_file_schemas(lines: DataFrame, headers: SizedTable) -> DataFrame:
    """Infer the type and count the missing values of each column in each file.

    A repeated header counts as a record and makes ``inferred_type`` 'string'; ``clean_type``
    ignores such lines. Missing values never widen a type, and an all-missing column is 'double'.
    """
    return _collect_column_stats(lines, headers).select(
        "file_name",
        expr("position + 1 AS column_no"),
        "column_name",
        _type_name("bits").alias("inferred_type"),
        _type_name("clean_bits").alias("clean_type"),
        expr("records - filled AS missing_count"),
    )


def _collect_stats_by_name(lines: DataFrame, headers: SizedTable) -> DataFrame:
    """Return stats per file and column name, keeping the first occurrence of a duplicate name."""
    first_position = F.min("position").over(
        Window.partitionBy("file_name", "column_name")
    )
    return (
        _collect_column_stats(lines, headers)
        .withColumn("first", first_position)
        .filter("position = first")
    )


def merge_schemas(lines: DataFrame, headers: SizedTable) -> DataFrame:
    """Merge the schemas of all files by column name, ignoring repeated headers.

    For each column, report how many files and records lack it, and how many files have a narrower
    type than the merged schema.
    """
    stats_by_type = (
        _collect_stats_by_name(lines, headers)
        .groupBy("column_name", "clean_bits")
        .agg(
            count("*").alias("files"),
            F.sum("clean_records").alias("records"),
            F.sum("clean_filled").alias("filled"),
            expr("sum(IF(position = 0, clean_records, 0)) AS leading_records"),
        )
    )
    # Only a few rows per column name remain, so the windows below are cheap.
    merged = stats_by_type.selectExpr(
        "*",
        "bit_or(clean_bits) OVER (PARTITION BY column_name) AS united_bits",
        "sum(leading_records) OVER () AS all_records",
    ).withColumns(
        {"own_type": _type_name("clean_bits"), "united_type": _type_name("united_bits")}
    )
    return merged.groupBy("column_name").agg(
        F.sum("files").alias("files_with"),
        expr(f"{headers.rows} - sum(files) AS files_without"),
        expr("max(all_records) - sum(records) AS absent_rows"),
        F.sum("filled").alias("filled_rows"),
        F.max("united_type").alias("united_type"),
        expr(
            "sum(IF(filled > 0 AND own_type != united_type, files, 0)) AS widened_files"
        ),
    )


def infer_columns(lines: DataFrame, headers: SizedTable) -> list[CsvColumn]:
    """Return all non-address columns, each with the type that fits its values across all files.

    The standard flow columns come first and keep their usual names. The label is always a string.
    """
    merged = (
        _collect_stats_by_name(lines, headers)
        .groupBy("column_name")
        .agg(F.min("position").alias("position"), bit_or("clean_bits").alias("bits"))
        .select("position", "column_name", _type_name("bits"))
    )
    types = {
        header: "string" if header == LABEL_HEADER else sql_type
        for _, header, sql_type in sorted(collect_bounded(merged, "columns"))
    }
    standard_columns = [column for column in FLOW_COLUMNS if column.header in types]
    for column in standard_columns:
        if column.type != "string" and types[column.header] == "string":
            logger.warning(
                "%r has values that are no numbers, so it stays text", column.header
            )
    return [
        column._replace(type=types[column.header])
        for column in add_extra_columns(standard_columns, types)
    ]


def infer_extra_columns(
    lines: DataFrame, headers: SizedTable, columns: Sequence[CsvColumn]
) -> dict[str, list[CsvColumn]]:
    """Map each file to ``columns`` plus its extra columns, whose types are inferred per file.

    Repeated headers are ignored.
    """
    column_types = _collect_stats_by_name(lines, headers).select(
        "file_name", "position", "column_name", _type_name("clean_bits")
    )
    types_by_file: dict[str, dict[str, str]] = defaultdict(dict)
    for file_name, _, header, sql_type in sorted(
        collect_bounded(column_types, "columns")
    ):
        types_by_file[file_name][header] = sql_type
    return {
        file_name: [
            column if column in columns else column._replace(type=types[column.header])
            for column in add_extra_columns(columns, types)
        ]
        for file_name, types in types_by_file.items()
    }
