"""DuckDB SQL equivalents of the queries in :mod:`flowloom.queries.features`."""

from __future__ import annotations

from flowloom.queries.common_sql import (
    zero_filled,
    distinct_count,
    union_for_each,
    nan_to_null,
)
from flowloom.schema import FLOW_NAMES, MEASURES


def _stddev_sql(name: str) -> str:
    value = zero_filled(name)
    return f"CASE WHEN min({value}) < max({value}) THEN stddev_pop({value}) ELSE 0 END"


def build_features_sql(
    fit_table: str, transform_table: str, passthrough_columns: str
) -> str:
    """Build SQL that preprocesses ``transform_table`` using statistics from ``fit_table``."""
    stat_exprs = [f"{distinct_count(name)} > 1 AS keep_{name}" for name in FLOW_NAMES]
    value_exprs = {"flow_time": zero_filled("flow_time"), "label": "code"}
    for name in MEASURES:
        stat_exprs += [
            f"avg({zero_filled(name)}) AS mean_{name}",
            f"{_stddev_sql(name)} AS std_{name}",
        ]
        value_exprs[name] = (
            f"({zero_filled(name)} - mean_{name}) / coalesce(nullif(std_{name}, 0), 1)"
        )
    feature_exprs = [
        f"CASE WHEN keep_{name} THEN {value_exprs[name]} END AS {name}"
        for name in FLOW_NAMES
    ]
    return f"""
        WITH fit AS (SELECT {", ".join(stat_exprs)} FROM {fit_table}),
        codes AS (
            SELECT text, row_number() OVER (ORDER BY text) - 1 AS code
            FROM (SELECT DISTINCT {zero_filled("label")} AS text FROM {fit_table}))
        SELECT {passthrough_columns}, {", ".join(feature_exprs)}
        FROM (SELECT *, unnest(fit) FROM (SELECT *, (SELECT fit FROM fit) AS fit FROM {transform_table}))
        LEFT JOIN codes ON text = {zero_filled("label")}"""


FEATURES = build_features_sql("flows", "flows", "flow_id, source_day")

FEATURES_UNDER_STORED_FIT = build_features_sql(
    "stored_flows", "flows", "flow_id, source_day"
)

DISTINCT_COUNTS = union_for_each(
    ("source_day", *FLOW_NAMES),
    lambda name: f"""
        SELECT '{name}' AS column_name, {distinct_count(name)} AS distinct_count FROM flows""",
)

CONSTANT_COLUMNS = union_for_each(
    ("source_day", *FLOW_NAMES),
    lambda name: f"""
        SELECT '{name}' AS column_name, {distinct_count(name)} <= 1 AS is_dropped,
               (SELECT count(*) FROM (SELECT 1 FROM flows GROUP BY source_day
                                      HAVING {distinct_count(name)} <= 1)) AS constant_days
        FROM flows""",
)

CLEANED_FLOWS = f"""
SELECT flow_id, source_day, {", ".join(f"{zero_filled(name)} AS {name}" for name in FLOW_NAMES)},
       {" + ".join(f"({nan_to_null(name)} IS NULL)::INT" for name in FLOW_NAMES)} AS missing_filled,
       {" + ".join(f"(isinf({name}) IS TRUE)::INT" for name in MEASURES)} AS infinite_replaced
FROM flows"""

LABEL_CODES = f"""
SELECT flow_id, {zero_filled("label")} AS label_text,
       dense_rank() OVER (ORDER BY {zero_filled("label")}) - 1 AS label_code
FROM flows"""

SCALER_STATISTICS = union_for_each(
    MEASURES,
    lambda name: f"""
        SELECT '{name}' AS measure_name, {distinct_count(name)} <= 1 AS is_constant,
               count(*) AS row_count, avg({zero_filled(name)}) AS mean_value,
               {_stddev_sql(name)} AS std_value
        FROM flows HAVING count(*) > 0""",
)

SCALER_DIVISORS = f"""
SELECT * EXCLUDE (is_constant), coalesce(nullif(std_value, 0), 1) AS divisor
FROM ({SCALER_STATISTICS})"""
