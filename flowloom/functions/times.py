"""Parse and truncate wall-clock flow timestamps, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from flowloom.functions.values import quoted

# Pattern for dd/MM/yyyy HH:mm:ss, and the (start, length) of each field.
_FLOW_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)
_TIME_FIELD_POSITIONS = {
    "year": (7, 4),
    "month": (4, 2),
    "day": (1, 2),
    "hour": (12, 2),
    "minute": (15, 2),
    "second": (18, 2),
}
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_flow_time(col_name: str = "flow_time") -> Column:
    """Parse a string column strictly as dd/MM/yyyy HH:mm:ss; invalid timestamps become null."""
    parts = [
        f"int(substr({quoted(col_name)}, {start}, {length}))"
        for start, length in _TIME_FIELD_POSITIONS.values()
    ]
    timestamp = expr(f"try_make_timestamp_ntz({', '.join(parts)})")
    return when(col(quoted(col_name)).rlike(_FLOW_TIME_PATTERN), timestamp)


def truncate_timestamp(unit: str, col_name: str) -> Column:
    """Truncate a TIMESTAMP_NTZ column to 'second', 'minute' or 'hour'.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    interval = f"INTERVAL '1' {unit}"
    return expr(
        f"{_EPOCH} + (({quoted(col_name)} - {_EPOCH}) DIV {interval}) * {interval}"
    )
