"""Column expressions to classify flows by label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from flowloom.schema import ATTACK, BENIGN


def is_attack(label: Column | str = "label") -> Column:
    """Return true unless the label is 'benign' (case-insensitive).

    Only explicitly benign labels are trusted: whitespace is not trimmed and null is an attack.
    """
    return ~lower(label).eqNullSafe(BENIGN)


def record_class(label: Column | str = "label") -> Column:
    """Map the label to 'attack' or 'benign'. The result is never null."""
    return when(is_attack(label), ATTACK).otherwise(BENIGN)


def label_text(label: Column | str = "label") -> Column:
    """Replace a null label with '0' to match the feature table."""
    return coalesce(label, lit("0"))
