"""DuckDB reference queries for :mod:`flowloom.queries.day_files`."""

from flowloom.functions.csv_fields import MISSING_TOKENS_SQL
from flowloom.queries.common_sql import RECORD_CLASS
from flowloom.schema import FLOW_COLUMNS

_DECLARED_TYPE_VALUES = ", ".join(
    f"('{column.header}', '{column.type}')" for column in FLOW_COLUMNS
)

# The `cells` CTE has one row per well-formed record and header column.
DAY_FILE_VIEWS = rf"""
declared(column_name, declared_type) AS (VALUES {_DECLARED_TYPE_VALUES}),
parsed AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS sound,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM flow_csv_lines),
headers AS (
    SELECT file_name, line_text AS header_line, fields AS header
    FROM parsed WHERE is_header AND sound AND line_text != ''),
names AS (
    SELECT *, column_no = min(column_no) OVER (PARTITION BY file_name, column_name) AS is_first
    FROM (SELECT file_name, generate_subscripts(header, 1)::INT AS column_no,
                 unnest(header) AS column_name FROM headers)),
lines AS (SELECT * FROM parsed JOIN headers USING (file_name) WHERE NOT is_header),
records AS (
    SELECT *, line_text != header_line AS clean
    FROM lines WHERE line_text != '' AND sound AND len(fields) <= len(header)),
cells AS (
    SELECT *, CASE
        WHEN value IS NULL THEN NULL
        WHEN regexp_full_match(value, '[-+]?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
            THEN 'bigint'
        WHEN regexp_full_match(lower(value), '[-+]?((\d+(\.\d*)?|\.\d+)(e[-+]?\d+)?|inf|infinity)')
            THEN 'double'
        WHEN lower(value) IN ('true', 'false') THEN 'boolean' ELSE 'string' END AS type
    FROM (SELECT file_name, line_no, clean, column_no, column_name, is_first,
                 CASE WHEN is_first THEN declared_type END AS declared_type,
                 CASE WHEN fields[column_no] NOT IN ({MISSING_TOKENS_SQL})
                      THEN fields[column_no] END AS value
          FROM records JOIN names USING (file_name) LEFT JOIN declared USING (column_name)))"""


def _inferred_type_sql(row_filter: str) -> str:
    def all_types_in(types: str) -> str:
        return f"bool_and(type IN ({types})) FILTER ({row_filter})"

    return f"""CASE WHEN {all_types_in("'bigint'")} THEN 'bigint'
                    WHEN {all_types_in("'bigint', 'double'")} IS NOT FALSE THEN 'double'
                    WHEN {all_types_in("'boolean'")} THEN 'boolean' ELSE 'string' END"""


_IS_TYPE_COMPATIBLE = "(declared_type IN (type, 'string') OR type = 'bigint')"

_TYPED_VALUES = ", ".join(
    f"max(value) FILTER (is_first AND column_name = '{header}' AND {_IS_TYPE_COMPATIBLE})::{sql_type} AS {name}"
    for name, header, sql_type in FLOW_COLUMNS
)

REQUESTED_RECORDS = f"""WITH {DAY_FILE_VIEWS}
SELECT source_day, line_no, {_TYPED_VALUES},
       coalesce(list(column_name || '=' || value ORDER BY column_no)
                FILTER (declared_type IS NULL AND value IS NOT NULL), []) AS extra_fields
FROM cells JOIN day_catalog USING (file_name)
WHERE source_day IN (SELECT source_day FROM day_requests) GROUP BY source_day, line_no"""

EXPECTED_STORE_COUNTS = f"""WITH {DAY_FILE_VIEWS}
SELECT CASE WHEN list_contains(header, 'Label') THEN {RECORD_CLASS} ELSE 'benign' END
           AS record_class,
       label, count(*) AS flow_count, count(DISTINCT source_day) AS day_count,
       count(*) AS intact_flows, count(*) AS well_addressed_flows
FROM ({REQUESTED_RECORDS}) JOIN day_catalog USING (source_day) JOIN headers USING (file_name)
GROUP BY 1, 2"""

FILE_SCHEMAS = f"""WITH {DAY_FILE_VIEWS}
SELECT file_name, column_no, column_name, {_inferred_type_sql("true")} AS inferred_type,
       {_inferred_type_sql("clean")} AS clean_type, count(line_no) - count(value) AS missing_count
FROM names LEFT JOIN cells USING (file_name, column_no, column_name) GROUP BY 1, 2, 3"""

MERGED_SCHEMA = f"""WITH {DAY_FILE_VIEWS},
counted AS (
    SELECT * FROM names
    LEFT JOIN (SELECT * FROM cells WHERE clean) USING (file_name, column_no, column_name, is_first)
    WHERE is_first),
own AS (
    SELECT column_name, {_inferred_type_sql("true")} AS own_type
    FROM counted GROUP BY file_name, column_name HAVING count(value) > 0),
united AS (
    SELECT column_name, count(DISTINCT file_name) AS files_with,
           (SELECT count(*) FROM headers) - count(DISTINCT file_name) AS files_without,
           (SELECT count(*) FROM records WHERE clean) - count(line_no) AS absent_rows,
           count(value) AS filled_rows, {_inferred_type_sql("true")} AS united_type
    FROM counted GROUP BY column_name)
SELECT *, (SELECT count(*) FROM own
           WHERE own.column_name = united.column_name AND own_type != united_type) AS widened_files
FROM united"""

REJECTED_LINES = f"""WITH {DAY_FILE_VIEWS},
bad_numbers AS (
    SELECT file_name, line_no, arg_min(column_name, column_no) AS leftmost
    FROM cells WHERE NOT {_IS_TYPE_COMPATIBLE} GROUP BY ALL),
checked AS (
    SELECT *, CASE WHEN line_text = '' THEN 'empty'
                   WHEN line_text = header_line THEN 'repeated_header'
                   WHEN NOT sound THEN 'bad_quotes'
                   WHEN len(fields) > len(header) THEN 'too_many_fields'
                   WHEN len(fields) < len(header) THEN 'too_few_fields'
                   WHEN leftmost IS NOT NULL THEN 'bad_number' END AS reason
    FROM lines LEFT JOIN bad_numbers USING (file_name, line_no))
SELECT file_name, line_no, reason, CASE WHEN reason = 'bad_number' THEN leftmost END AS bad_column,
       line_text
FROM checked WHERE reason IS NOT NULL"""
