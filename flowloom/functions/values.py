"""Helpers for missing and infinite values. A value is *missing* if it is null or NaN.

Expressions are returned as SQL strings, so a wide table needs only one JVM call per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

FLOATING_TYPES = (DoubleType, FloatType)


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(table: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with the table's columns."""
    existing_names = {name.lower() for name in table.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return f"IF(abs(double({value})) < double('inf'), {value}, NULL)"


def nan_as_null(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"IF(isnan({value}), NULL, {value})"


def comparable(field: StructField) -> str:
    """Return SQL that normalises a column for comparison: NaN to null and -0.0 to 0.0."""
    name = quoted(field.name)
    return (
        f"({nan_as_null(name)} + 0)"
        if isinstance(field.dataType, FLOATING_TYPES)
        else name
    )


def finite(field: StructField) -> str:
    """Return SQL that nulls out non-finite floating-point values. Other types are unchanged."""
    name = quoted(field.name)
    return finite_or_null(name) if isinstance(field.dataType, FLOATING_TYPES) else name


def fill_with_zero(field: StructField) -> str:
    """Return SQL that fills missing and infinite values with the type's zero (0, '0' or false).

    Types without a zero value, such as timestamps and arrays, are unchanged.
    """
    if isinstance(field.dataType, (NumericType, StringType, BooleanType)):
        return f"coalesce({finite(field)}, CAST(0 AS {field.dataType.simpleString()}))"
    return quoted(field.name)
