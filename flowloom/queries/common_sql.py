"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from flowloom.schema import FLOW_NAMES, FLOW_TYPES

FLOW_SELECT_LIST = ", ".join(FLOW_NAMES)
IS_ATTACK = "(lower(label) IS DISTINCT FROM 'benign')"
RECORD_CLASS = f"CASE WHEN {IS_ATTACK} THEN 'attack' ELSE 'benign' END"

COMPLETE_DAYS = """
SELECT source_day FROM store_files WHERE record_class = 'benign'
INTERSECT SELECT source_day FROM store_files WHERE record_class = 'attack'"""

BOTH_EDITIONS = """
SELECT 'lab' AS edition, source_day, src_ip, dst_ip, src_port, dst_port, protocol, label
FROM lab_flows
UNION ALL SELECT 'store', source_day, src_ip, dst_ip, NULL, dst_port, protocol, label
FROM stored_flows"""


def union_for_each(names: Iterable[str], build_query: Callable[[str], str]) -> str:
    """Build one query per name and combine them with UNION ALL."""
    return "\nUNION ALL\n".join(f"({build_query(name)})" for name in names)


def nan_to_null(name: str) -> str:
    """Return an expression that replaces NaN with null in a column."""
    is_double = FLOW_TYPES.get(name) == "double"
    return f"CASE WHEN NOT isnan({name}) THEN {name} END" if is_double else name


def zero_filled(name: str) -> str:
    """Return an expression that replaces a flow column's missing and infinite values with zero."""
    if FLOW_TYPES[name] == "string":
        return f"coalesce({name}, '0')"
    return f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END"


def distinct_count(name: str) -> str:
    """Return a distinct count expression that treats null and NaN as a single value."""
    value = nan_to_null(name)
    return f"(count(DISTINCT {value}) + (count({value}) < count(*))::INT)"


def is_valid_address(ip: str) -> str:
    """Return a predicate that matches dotted-decimal IPv4 addresses without leading zeros."""
    return rf"""(regexp_full_match({ip}, '((0|[1-9][0-9]{{0,2}})\.){{3}}(0|[1-9][0-9]{{0,2}})')
        AND list_max(TRY_CAST(string_split({ip}, '.') AS INT[])) <= 255)"""


def private_range(ip: str) -> str:
    """Return an expression for the private range matching an address's prefix, or null if none."""
    prefixes_172 = ", ".join(f"'172.{octet}.'" for octet in range(16, 32))
    return f"""CASE WHEN {ip} LIKE '10.%' THEN '10/8'
        WHEN left({ip}, 7) IN ({prefixes_172}) THEN '172.16/12'
        WHEN {ip} LIKE '192.168.%' THEN '192.168/16' END"""


FLOW_START = """CASE
    WHEN strftime(try_strptime(flow_time, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S') = flow_time
         AND flow_time NOT LIKE '%/0000 %' AND length(flow_time) = 19
    THEN try_strptime(flow_time, '%d/%m/%Y %H:%M:%S') END"""
