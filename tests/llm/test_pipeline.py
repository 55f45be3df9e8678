"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from flowloom.llm.staging import stage_table
from flowloom.llm.tables import read_text_table
from flowloom.llm.token_files import read_token_files
from tests.llm.support import (
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
    write_text_tables,
)

ITEM = random_text("item", 25)
CLEAN = [
    (doc_id, random_text(doc_id, 120), "en", "ab"[doc_id % 2], 0)
    for doc_id in range(60)
]
CLEAN += [
    (60, random_text("long", 3000), None, None, None),
    (None, random_text("keyless", 90), "en", "b", 0),
]
NO_LANGUAGE = [
    (70, None, "en", "a", 0),
    (71, "", None, "a", 0),
    (72, "123 456", "en", "b", 0),
]
DUPLICATE_DOCS = [
    (80, CLEAN[5][1], "en", "a", 0),
    (81, CLEAN[5][1].upper(), "en", "b", 0),
]
CONTAMINATED_DOCS = [
    (
        90,
        f"{random_text(90, 70)} {ITEM.replace(' ', ' oh ', 1)}. {random_text(91, 9)}",
        "en",
        "b",
        0,
    )
] * 2


def keys(rows):
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    documents = [*CLEAN, *NO_LANGUAGE, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_text_tables(
        data_dir, documents=documents, benchmark=[(1, ITEM), (2, None)]
    )


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    conflicting_columns = (
        "guess",
        "fingerprint",
        "benchmark_items",
        "document",
        "start",
    )
    docs_df = with_conflicting_columns(
        read_text_table(spark, corpus_dir, "documents"), *conflicting_columns
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = stage_table(stage(spark, docs_df, corpus_dir), name)
        outputs.append(docs_df.collect())
        if len(outputs) < len(corpus_pipeline.STAGES):
            assert docs_df.columns == input_columns and conflicting_columns_preserved(
                outputs[-1], *conflicting_columns
            )
    return outputs


def test_each_filter_drops_only_expected_documents(results):
    assert keys(results[0]) == keys(CLEAN + DUPLICATE_DOCS + CONTAMINATED_DOCS)
    assert keys(results[1]) == keys(CLEAN + CONTAMINATED_DOCS[:1])
    assert Counter(row[:5] for row in results[2]) == Counter(CLEAN)


def test_sources_are_resampled_before_encoding(results):
    mixed_rows, encoded_rows = results[3:]
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts["a"] < 20 < source_counts["b"] and source_counts[None] == 2
    assert keys(encoded_rows) == keys(mixed_rows)


def test_end_to_end_run_matches_stage_by_stage_output(
    spark, corpus_dir, results, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert Counter(encoded_df.collect()) == Counter(results[-1])
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == len(results[-1])


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_text_tables(tmp_path)).collect() == []
