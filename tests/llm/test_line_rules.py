"""Tests for quality rules and per-host boilerplate line removal."""

import duckdb
import pytest

from flowloom.llm import queries, queries_sql
from flowloom.llm.line_rules import STATISTICS, QualityRules, apply_quality_rules
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

SCHEMA = "doc_id long, source string, text string"


def test_text_statistics_match_expected_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\n \n ": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "x a b c y a b\nc #<😀>": (9, 12, 3, 0, 6),
        "one\ntwo\none\n\n\none \none\u00a0": (5, 16, 0, 1, 0),
        "word " * 100_000: (100_000, 400_000, 0, 0, 100_000),
        # Enough distinct n-grams to cause hash collisions.
        " ".join(f"{n:06}" for n in range(400_000)): (400_000, 2_400_000, 0, 0, 0),
    }
    result_df = apply_quality_rules(
        local_table(spark, [(1, "a", text) for text in expected], SCHEMA)
    )
    assert {
        row.text: row[1:] for row in result_df.select("text", *STATISTICS).collect()
    } == expected
    assert "Python" not in get_executed_plan(result_df)


@pytest.mark.parametrize("large", [False, True])
def test_removes_boilerplate_and_rejects_documents_below_min_words(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        (doc_id, "shop", f"{random_text(doc_id, 10)}\n\n Page  {doc_id}7 of the SHOP")
        for doc_id in range(3)
    ]
    rows += [(3, "shop", "page 1 of the shop\nfour words are left")]
    rows += [(4, "shop", "page 1 of the shop\njust five words are left")]
    rows += [(5, "blog", "page 1 of the shop")] * 3 + [
        (6, "blog", "page 1 of the shop")
    ]
    rows += [(None, None, f"no host\n{random_text(seed, 4)}") for seed in range(3)]
    conflicting_columns = ("document", "removed", "line", "host", "counted")
    docs_df = with_conflicting_columns(
        local_table(spark, rows, SCHEMA), *conflicting_columns, "kept"
    )
    actual = apply_quality_rules(
        docs_df, QualityRules(min_words=5, max_line_documents=2)
    ).collect()

    expected = [(doc_id, f"{random_text(doc_id, 10)}\n", True) for doc_id in range(3)]
    expected += [
        (3, "four words are left", False),
        (4, "just five words are left", True),
    ]
    expected += [(doc_id, "page 1 of the shop", True) for doc_id in (5, 5, 5, 6)]
    expected += [(None, random_text(seed, 4), True) for seed in range(3)]
    assert_same_rows(
        [(row.doc_id, row.clean_text, row.kept) for row in actual], expected
    )
    assert conflicting_columns_preserved(actual, *conflicting_columns)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(local_table(spark, [], SCHEMA)).collect() == []


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.QUALITY_RULES_SQL)
    result_df = queries.judge_by_rules(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
