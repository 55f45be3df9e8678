"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from flowloom.functions.values import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Return the named column, quoted so that the name can contain dots or spaces."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(quoted_col(name), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def content_key(*values: Column) -> Column:
    """Return a non-null 128-bit hash key that is equal for equal values, including nulls."""
    hash_inputs = [expr for value in values for expr in (value.isNull(), value)]
    return struct(
        *[xxhash64(lit(field), *hash_inputs).alias(field) for field in ("high", "low")]
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body or its lambdas reuse it."""
    return transform(array(value), body)[0]
