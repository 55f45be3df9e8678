"""Expressions to split daily CSV lines into fields and cast their values.

Fields are comma-separated. A field either contains no double quotes or is fully quoted, with
embedded quotes doubled. Whitespace is not trimmed. Spark's CSV reader silently repairs bad quoting,
parses ``1d`` as a number and does not recognise ``inf``, so these rules are implemented here.

Arguments are SQL strings, so they can also refer to SQL lambda variables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The default NA values recognised by pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",]*+)'
_WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf',"?+((?<="){_INSIDE_QUOTES}|[^,]*+)'

_TYPE_PATTERNS = {
    "bigint": r"^[+-]?[0-9]++\z",
    "double": r"^[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))\z",
    "boolean": r"^(?i:true|false)\z",
}


def has_sound_quotes(line: str) -> Column:
    """Return true if every field in the line either has no quotes or is properly quoted."""
    return expr(f"""NOT contains({line}, '"') OR {line} RLIKE r'{_WELL_FORMED_LINE}'""")


def _extract_field_contents(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, r'{_FIELD_CONTENT}', 1)"


def count_fields(line: str) -> Column:
    """Count the fields in a well-formed line. Lines without quotes do not need to be split."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    return expr(
        f"""IF(contains({line}, '"'), size({_extract_field_contents(line)}), {comma_count} + 1)"""
    )


def split_fields(line: str) -> Column:
    """Split a well-formed line into unquoted fields, with a fast path for lines without quotes."""
    unescaped = f"""transform({_extract_field_contents(line)}, text -> replace(text, '""', '"'))"""
    return expr(f"""IF(contains({line}, '"'), {unescaped}, split({line}, ','))""")


def is_missing(field: str) -> str:
    """Return a SQL predicate that checks whether the field is null or a missing-value token."""
    return f"coalesce({field} IN ({MISSING_TOKENS_SQL}), true)"


def cast_field(field: str, sql_type: str) -> str:
    """Return SQL casting to bigint, double, boolean or string; null if missing or invalid."""
    if sql_type == "string":
        return f"IF({is_missing(field)}, NULL, {field})"
    return f"IF({field} RLIKE r'{_TYPE_PATTERNS[sql_type]}', try_cast({field} AS {sql_type}), NULL)"


def quote_if_needed(field: str) -> str:
    """Return SQL that quotes and escapes a field containing a comma, quote or line break."""
    quoted_field = f"""'"' || replace({field}, '"', '""') || '"'"""
    return rf"""IF({field} RLIKE r'[,"\r\n]', {quoted_field}, {field})"""
