"""Parse daily CSV files with differing headers.

The input is a table of lines: ``file_name``, ``line_no`` and ``line_text``. A file's header is its
first line. Headers are joined to the lines, so that columns match by name rather than position,
and all files are parsed in one scan without a shuffle, regardless of file size.
"""

from __future__ import annotations

import dataclasses
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    size,
    transform,
    when,
)

from flowloom.functions import csv_fields
from flowloom.functions.labels import record_class
from flowloom.functions.values import quoted
from flowloom.operators.sizing import (
    SizedTable,
    collect_bounded,
    local_lookup,
    look_up,
    materialize,
)
from flowloom.schema import (
    ADDRESS_HEADERS,
    ADDRESS_NAMES,
    BENIGN,
    FLOW_COLUMNS,
    LABEL_HEADER,
    CsvColumn,
)

_RESERVED_NAMES = (
    *ADDRESS_NAMES,
    "source_day",
    "file_name",
    "line_no",
    "record_class",
    "label",
    "store_version",
)


def extract_file_headers(lines: DataFrame) -> SizedTable:
    """Return each file's ``header_no``, ``header_line`` and column names (``header``).

    A file whose first line is empty or has invalid quoting is omitted and treated as absent.
    """
    # Aggregating the text along with the line number would make Spark sort every line.
    min_line_nos = collect_bounded(lines.groupBy("file_name").min("line_no"), "files")
    header_keys = local_lookup(
        lines.sparkSession, min_line_nos, "file_name string, line_no bigint"
    )
    first_lines = lines.join(header_keys, ["file_name", "line_no"]).selectExpr(
        "file_name", "line_no AS header_no", "line_text AS header_line"
    )
    valid_headers = first_lines.filter("header_line != ''").filter(
        csv_fields.has_sound_quotes("header_line")
    )
    return materialize(
        valid_headers.withColumn("header", csv_fields.split_fields("header_line"))
    )


def check_data_lines(
    lines: DataFrame, headers: SizedTable, columns: Sequence[CsvColumn] = FLOW_COLUMNS
) -> DataFrame:
    """Join data lines to their headers and flag malformed ones before parsing into ``columns``.

    ``fault`` is null for a well-formed record, and otherwise 'empty', 'bad_quotes' or
    'too_many_fields'. A short record is considered well-formed, with its trailing fields missing.
    """
    header_names = lit([column.header for column in columns]).cast("array<string>")
    positions = transform(
        header_names, lambda name: array_position("header", name).cast("int") - 1
    )
    layouts = headers.table.withColumns(
        {"positions": positions, "has_label": array_contains("header", LABEL_HEADER)}
    )
    parse_error = (
        when(col("line_text") == "", "empty")
        .when(~csv_fields.has_sound_quotes("line_text"), "bad_quotes")
        .when(csv_fields.count_fields("line_text") > size("header"), "too_many_fields")
    )
    joined = look_up(
        lines, dataclasses.replace(headers, table=layouts), ["file_name"], "inner"
    )
    return joined.filter("line_no != header_no").withColumn("fault", parse_error)


def parse_records(checked_lines: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse the well-formed records from :func:`check_data_lines` for :func:`typed_columns`."""
    return _with_typed_values(checked_lines.filter("fault IS NULL"), columns)


def _with_typed_values(
    checked_lines: DataFrame, columns: Sequence[CsvColumn]
) -> DataFrame:
    """Add each line's ``fields`` and one array of cast column values per SQL type.

    With one expression per column, the generated code would be too large for the JVM to compile.
    """
    array_exprs = [
        f"""transform(transform({_header_positions_sql(columns, sql_type)}, position -> get(fields, position)),
                      field -> {csv_fields.cast_field("field", sql_type)}) AS {sql_type}_values"""
        for sql_type in sorted({column.type for column in columns})
    ]
    with_fields = checked_lines.withColumn(
        "fields", csv_fields.split_fields("line_text")
    )
    return with_fields.selectExpr("*", *array_exprs)


def _header_positions_sql(columns: Sequence[CsvColumn], sql_type: str) -> str:
    """Build a SQL array expression with the header positions of the columns of ``sql_type``."""
    position_exprs = [
        f"positions[{i}]" for i, column in enumerate(columns) if column.type == sql_type
    ]
    return f"array({', '.join(position_exprs)})"


def malformed(checked_lines: DataFrame) -> DataFrame:
    """Return unparsable records with ``record_class`` set to 'malformed'.

    The input must have a ``source_day`` column. Empty lines do not count as records.
    """
    return checked_lines.filter("fault != 'empty'").selectExpr(
        "source_day",
        "'malformed' AS record_class",
        "file_name",
        "line_no",
        "fault",
        "line_text",
    )


def count_lines_by_error(checked_lines: DataFrame) -> DataFrame:
    """Count each file's lines by ``fault``, keeping a separate row for each malformed record.

    A single scan thus yields both the daily row counts and the records to quarantine.
    """
    detail_exprs = [
        f"IF(fault != 'empty', {name}, NULL) AS {name}"
        for name in ("line_no", "line_text")
    ]
    return checked_lines.groupBy("file_name", "fault", *map(expr, detail_exprs)).count()


def count_records(line_counts: DataFrame, headers: SizedTable) -> DataFrame:
    """Count each file's well-formed ``records`` and ``malformed`` ones, even if both are 0."""
    return (
        line_counts.select("file_name", "fault", "count")
        .union(headers.table.selectExpr("file_name", "NULL", "0"))
        .groupBy("file_name")
        .agg(
            expr("sum(IF(fault IS NULL, count, 0)) AS records"),
            expr("sum(IF(fault != 'empty', count, 0)) AS malformed"),
        )
    )


def typed_columns(columns: Sequence[CsvColumn]) -> list[Column]:
    """Return typed columns. Absent fields, missing-value tokens and failed casts are null."""
    index_by_type = defaultdict(itertools.count)
    return [
        expr(
            f"{column.type}_values[{next(index_by_type[column.type])}] AS {quoted(column.name)}"
        )
        for column in columns
    ]


def extra_fields() -> Column:
    """Return a record's unmapped, non-missing fields as 'name=value', in header order."""
    is_extra = f"NOT array_contains(positions, i) AND field NOT IN ({csv_fields.MISSING_TOKENS_SQL})"
    pairs = f"transform(fields, (field, i) -> IF({is_extra}, header[i] || '=' || field, NULL))"
    has_extras = "size(header) > size(array_remove(positions, -1))"
    return expr(f"IF({has_extras}, array_compact({pairs}), array()) AS extra_fields")


def parse_and_classify_flows(
    checked_lines: DataFrame, columns: Sequence[CsvColumn]
) -> DataFrame:
    """Parse well-formed lines with a ``source_day`` into typed records and assign their class.

    All flows in a file without a label column are benign; a missing label value means an attack.
    """
    names = [column.name for column in columns]
    typed = parse_records(checked_lines, columns).select(
        "source_day",
        "line_no",
        when(~col("has_label"), BENIGN).alias("record_class"),
        *typed_columns(columns),
    )
    label_class = record_class() if "label" in names else lit(BENIGN)
    return typed.withColumn("record_class", coalesce("record_class", label_class))


def add_extra_columns(
    columns: Sequence[CsvColumn], header_names: Iterable[str]
) -> list[CsvColumn]:
    """Return ``columns`` plus a string column for each additional header, excluding addresses.

    'Vlan.Id' becomes ``vlan_id``. Name collisions get a numeric suffix: ``label_2``.
    """
    result = list(columns)
    known_headers = {*ADDRESS_HEADERS, *(column.header for column in columns)}
    used_names = {*_RESERVED_NAMES, *(column.name.lower() for column in columns)}
    for header in dict.fromkeys(header_names):
        if header not in known_headers:
            stem = re.sub(r"\W+", "_", header.lower()).strip("_") or "unnamed"
            candidates = itertools.chain(
                [stem], (f"{stem}_{suffix}" for suffix in itertools.count(2))
            )
            name = next(name for name in candidates if name not in used_names)
            used_names.add(name)
            result.append(CsvColumn(name, header, "string"))
    return result


def validate_lines(
    lines: DataFrame, columns: Sequence[CsvColumn] = FLOW_COLUMNS
) -> DataFrame:
    """Strictly validate every data line and cast its values.

    ``reason`` is null for a valid line. Otherwise it is the first match among 'empty',
    'repeated_header', 'bad_quotes', 'too_many_fields', 'too_few_fields' and 'bad_number'. For
    'bad_number', ``bad_column`` is the header name of the leftmost invalid field.
    """
    parsed = _with_typed_values(
        check_data_lines(lines, extract_file_headers(lines), columns), columns
    )
    bad_positions = [
        f"""filter({_header_positions_sql(columns, sql_type)}, (position, i) -> {sql_type}_values[i] IS NULL
                   AND NOT {csv_fields.is_missing("get(fields, position)")})"""
        for sql_type in sorted({column.type for column in columns} - {"string"})
    ]
    first_bad_position = (
        f"array_min(concat({', '.join(['array(int(NULL))', *bad_positions])}))"
    )
    reason = """CASE WHEN line_text = header_line THEN 'repeated_header'
                     WHEN fault IS NOT NULL THEN fault
                     WHEN size(fields) < size(header) THEN 'too_few_fields'
                     WHEN bad_position IS NOT NULL THEN 'bad_number' END"""
    bad_column = expr(
        "IF(reason = 'bad_number', header[bad_position], NULL) AS bad_column"
    )
    return (
        parsed.withColumn("bad_position", expr(first_bad_position))
        .withColumn("reason", expr(reason))
        .select(
            "file_name",
            "line_no",
            "reason",
            bad_column,
            "line_text",
            *typed_columns(columns),
        )
    )
