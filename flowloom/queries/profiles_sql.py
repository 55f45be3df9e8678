"""DuckDB SQL equivalents of the queries in :mod:`flowloom.queries.profiles`."""

from flowloom.queries.common_sql import FLOW_START, IS_ATTACK, union_for_each
from flowloom.schema import LAB_MEASURES, MEASURES

LABEL_DISTRIBUTION = """
SELECT label, count(*) AS flow_count, rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM flows WHERE label IS NOT NULL GROUP BY label"""

ATTACK_CALENDAR = f"""
WITH timed AS (
    SELECT source_day, coalesce(label, '0') AS label, {FLOW_START} AS start,
           count(*) OVER (PARTITION BY source_day) AS day_rows
    FROM flows),
attacks AS (
    SELECT *, count(start) OVER (PARTITION BY source_day, label, date_trunc('minute', start)) AS n
    FROM timed WHERE {IS_ATTACK})
SELECT source_day, label, count(*) AS flow_count, count(*) / max(day_rows) AS day_share,
       min(start) AS first_time, max(start) AS last_time,
       first(date_trunc('minute', start) ORDER BY n DESC, start) AS peak_minute,
       max(n) AS peak_flows
FROM attacks GROUP BY source_day, label"""

SERVICE_LABELS = f"""
WITH counts AS (
    SELECT coalesce(protocol, 0) AS protocol, coalesce(dst_port, 0) AS dst_port,
           coalesce(label, '0') AS label, count(*) AS n
    FROM flows GROUP BY 1, 2, 3)
SELECT protocol, dst_port, sum(n)::BIGINT AS flow_count,
       coalesce(sum(n) FILTER ({IS_ATTACK}), 0)::BIGINT AS attack_flows, count(*) AS label_count,
       first(label ORDER BY n DESC, label) FILTER ({IS_ATTACK}) AS top_attack,
       coalesce(max(n) FILTER ({IS_ATTACK}), 0) AS top_attack_flows
FROM counts GROUP BY protocol, dst_port"""

MEASURE_PROFILES = union_for_each(
    MEASURES,
    lambda name: f"""
        SELECT source_day, '{name}' AS measure_name, count(*) - count(x) AS null_count,
               count(*) FILTER (isnan(x)) AS nan_count,
               count(*) FILTER (isinf(x)) AS infinite_count, count(finite) AS finite_count,
               min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
               CASE WHEN min(finite) = max(finite) THEN 0 ELSE stddev_pop(finite) END AS std_value
        FROM (SELECT source_day, {name}::DOUBLE AS x, CASE WHEN isfinite(x) THEN x END AS finite
              FROM flows)
        GROUP BY source_day""",
)

_EDITIONS = f"""editions AS (
    SELECT * FROM (
        SELECT true AS original, source_day, {FLOW_START} AS start, label, {", ".join(LAB_MEASURES)}
        FROM flows
        UNION ALL
        SELECT false, source_day, date_trunc('second', started_at), label, {", ".join(LAB_MEASURES)}
        FROM lab_flows)
    WHERE source_day IN (SELECT source_day FROM flows
                         INTERSECT SELECT source_day FROM lab_flows))"""

EDITION_LABELS = f"""WITH {_EDITIONS},
counts AS (
    SELECT source_day, coalesce(lower(label), '0') AS label_key,
           count(*) FILTER (original) AS original_rows, count(*) FILTER (NOT original) AS lab_rows
    FROM editions GROUP BY 1, 2)
SELECT *, lab_rows - original_rows AS row_change,
       original_rows / sum(original_rows) OVER (PARTITION BY source_day) AS original_share,
       lab_rows / sum(lab_rows) OVER (PARTITION BY source_day) AS lab_share
FROM counts"""

EDITION_MATCHES = f"""WITH {_EDITIONS},
matched AS (
    SELECT source_day, original, CASE
        WHEN start IS NULL OR dst_port IS NULL OR protocol IS NULL OR flow_duration IS NULL
            THEN 'unmatchable'
        WHEN bool_and(original) OVER signature THEN 'only_original'
        WHEN NOT bool_or(original) OVER signature THEN 'only_lab'
        WHEN count(*) OVER signature > 2 THEN 'ambiguous'
        WHEN count(DISTINCT [lower(label)]) OVER signature = 1 THEN 'same_label'
        ELSE 'relabelled' END AS outcome
    FROM editions
    WINDOW signature AS (PARTITION BY source_day, start, dst_port, protocol, flow_duration))
SELECT source_day, outcome, count(*) FILTER (original) AS original_rows,
       count(*) FILTER (NOT original) AS lab_rows
FROM matched GROUP BY source_day, outcome"""

EDITION_DISTANCES = f"WITH {_EDITIONS} " + union_for_each(
    LAB_MEASURES,
    lambda name: f"""
        SELECT source_day, '{name}' AS measure_name, max(a) AS original_values,
               max(b) AS lab_values,
               max(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) AS ks_distance
        FROM (SELECT source_day,
                     count(x) FILTER (original) OVER (day ORDER BY x) AS a,
                     count(x) FILTER (NOT original) OVER (day ORDER BY x) AS b,
                     count(x) FILTER (original) OVER day AS all_a,
                     count(x) FILTER (NOT original) OVER day AS all_b
              FROM (SELECT *, CASE WHEN isfinite({name}) THEN {name} END AS x FROM editions)
              WINDOW day AS (PARTITION BY source_day))
        GROUP BY source_day""",
)
