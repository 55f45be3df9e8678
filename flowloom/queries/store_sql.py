"""DuckDB SQL equivalents of the queries in :mod:`flowloom.queries.store`."""

from flowloom.functions.csv_fields import MISSING_TOKENS_SQL
from flowloom.queries.common_sql import (
    COMPLETE_DAYS,
    FLOW_SELECT_LIST,
    IS_ATTACK,
    RECORD_CLASS,
    is_valid_address,
    private_range,
    nan_to_null,
)
from flowloom.queries.features_sql import build_features_sql
from flowloom.queries.feeds_sql import FEED_VIEWS
from flowloom.schema import DEFAULT_SAMPLE_SIZE, FLOW_TYPES

REQUESTED_STORED_FLOWS = f"""
SELECT src_ip, dst_ip, flow_id, record_class, {FLOW_SELECT_LIST}, source_day FROM stored_flows
WHERE source_day IN (SELECT source_day FROM day_requests) AND source_day IN ({COMPLETE_DAYS})"""

STORED_DAY_FEATURES = build_features_sql(
    f"({REQUESTED_STORED_FLOWS})",
    f"({REQUESTED_STORED_FLOWS})",
    "coalesce(src_ip, '0') AS src_ip, coalesce(dst_ip, '0') AS dst_ip, flow_id, source_day",
)

_ROUND_TRIP_COLUMNS = ", ".join(
    (
        f"CASE WHEN {name} NOT IN ({MISSING_TOKENS_SQL}) THEN {name} END AS {name}"
        if sql_type == "string"
        else f"{nan_to_null(name)} AS {name}"
    )
    for name, sql_type in FLOW_TYPES.items()
)

EXPORTED_FLOWS = f"""
SELECT flow_id, source_day, {RECORD_CLASS} AS record_class, {_ROUND_TRIP_COLUMNS} FROM flows"""

INGEST_PLAN = f"""
WITH days AS (
    SELECT source_day, count(*) AS times_requested,
           (SELECT count(*) FROM stored_flows s WHERE s.source_day = r.source_day) AS stored_rows,
           (SELECT count(*) FROM flows f WHERE f.source_day = r.source_day) AS source_rows
    FROM day_requests r GROUP BY source_day),
planned AS (
    SELECT *, CASE WHEN source_day IN ({COMPLETE_DAYS}) THEN 'reuse'
                   WHEN source_day NOT IN (SELECT source_day FROM day_catalog) THEN 'unknown'
                   WHEN source_rows = 0 THEN 'unavailable'
                   WHEN stored_rows > 0 OR source_day IN (SELECT source_day FROM store_files)
                   THEN 'rewrite' ELSE 'write' END AS action
    FROM days)
SELECT source_day, times_requested, action, stored_rows, source_rows,
       CASE WHEN action = 'reuse' THEN stored_rows WHEN action LIKE '%write' THEN source_rows
            ELSE 0 END AS result_rows
FROM planned"""

RUN_COUNTS = f"""
SELECT CASE WHEN source_day IS NULL THEN 'run' ELSE 'day' END AS scope,
       coalesce(source_day, '') AS source_day, count(*) FILTER ({IS_ATTACK}) AS attack_rows,
       count(*) FILTER (NOT {IS_ATTACK}) AS benign_rows, count(*) AS total_rows,
       CASE WHEN source_day IS NULL THEN least({DEFAULT_SAMPLE_SIZE}, count(*)) END
           AS preprocessed_rows
FROM flows SEMI JOIN day_requests USING (source_day) SEMI JOIN day_catalog USING (source_day)
GROUP BY ROLLUP (flows.source_day)"""

STORE_AUDIT = f"""
SELECT source_day, source_day IN ({COMPLETE_DAYS}) AS is_complete, count(flow_id) AS row_count,
       count(flow_id) FILTER (written_at IS NULL) AS leftover_rows,
       count(flow_id) FILTER (record_class != {RECORD_CLASS}) AS misfiled_rows,
       count(flow_id) FILTER ((src_ip != '' AND dst_ip != '') IS NOT TRUE) AS unaddressed_rows
FROM (SELECT source_day FROM stored_flows UNION SELECT source_day FROM store_files)
LEFT JOIN stored_flows USING (source_day) LEFT JOIN store_files USING (source_day, record_class)
GROUP BY source_day"""

ATTACK_SOURCE_STATUS = f"""WITH {FEED_VIEWS},
attacks AS (
    SELECT source_day, nullif(src_ip, '') AS source, CASE
        WHEN coalesce(src_ip, '') = '' THEN 'no_address'
        WHEN src_ip IN (SELECT ip FROM pools WHERE kind = 'malicious') THEN 'listed'
        WHEN src_ip IN (SELECT ip FROM listed JOIN usable USING (fetch_id)
                        JOIN feed_registry USING (feed_name) WHERE kind = 'malicious')
        THEN 'listed_elsewhere_or_before' ELSE 'never_listed' END AS standing
    FROM stored_flows WHERE record_class = 'attack')
SELECT source_day, standing, count(*) AS flow_count, count(DISTINCT source) AS source_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_day) AS day_share
FROM attacks GROUP BY source_day, standing"""

ADDRESS_RANGE_MIX = f"""
WITH ends AS (
    SELECT *, CASE WHEN ip IS NULL THEN 'none' WHEN NOT {is_valid_address("ip")} THEN 'malformed'
                   ELSE coalesce({private_range("ip")}, 'public') END AS address_range
    FROM (SELECT source_day, record_class, unnest(['src', 'dst']) AS endpoint,
                 unnest([nullif(src_ip, ''), nullif(dst_ip, '')]) AS ip FROM stored_flows))
SELECT source_day, record_class, endpoint, address_range, count(*) AS flow_count,
       count(DISTINCT ip) AS address_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_day, record_class, endpoint) AS share
FROM ends GROUP BY 1, 2, 3, 4"""
