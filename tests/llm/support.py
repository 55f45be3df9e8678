"""Synthetic text and small table helpers for the text operator tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.llm.tables import TEXT_TABLES
from flowloom.operators.sizing import local_table

# Inputs known to break text processing: null, empty, whitespace-only, Unicode spaces and multibyte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É a\u00a0b\u2003c \x1c😀 \x00 ß İ",
]


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def split_on_whitespace(text):
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return local_table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(table, *names):
    """Add columns whose names may collide with an operator's own columns."""
    return table.withColumns({name: lit(f"my {name}") for name in names})


def conflicting_columns_preserved(rows, *names):
    """Return whether the columns added by :func:`with_conflicting_columns` are unchanged."""
    return all(row[name] == f"my {name}" for row in rows for name in names)


def read_table_rows(folder, table_name):
    """Read a Parquet table from ``folder`` as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_text_tables(folder, **tables):
    """Write every text table to Parquet from row tuples; omitted tables are written empty."""
    for name, ddl in TEXT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)
