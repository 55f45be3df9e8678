"""DuckDB SQL that reproduces the final results of the jobs in :mod:`flowloom.queries.streams`."""

from flowloom.queries.common_sql import FLOW_START
from flowloom.queries.day_files_sql import DAY_FILE_VIEWS

HOURLY_LABEL_COUNTS = f"""
SELECT date_trunc('hour', {FLOW_START}) AS hour_start, label, count(*) AS flow_count
FROM flows WHERE label IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2"""

RECORDS_PER_DAY = f"""WITH {DAY_FILE_VIEWS},
fates AS (
    SELECT file_name, CASE
        WHEN NOT sound OR len(fields) > len(header) THEN 'malformed'
        WHEN NOT list_contains(header, 'Label') THEN 'benign'
        WHEN lower(fields[list_position(header, 'Label')]) = 'benign' THEN 'benign'
        ELSE 'attack' END AS fate
    FROM lines WHERE line_text != '')
SELECT source_day, count(*) FILTER (fate = 'benign') AS benign_rows,
       count(*) FILTER (fate = 'attack') AS attack_rows,
       count(*) FILTER (fate = 'malformed') AS malformed_lines
FROM day_catalog JOIN headers USING (file_name) LEFT JOIN fates USING (file_name)
GROUP BY source_day"""
