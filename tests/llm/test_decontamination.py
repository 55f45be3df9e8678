"""Tests for benchmark decontamination, validated against exact edit distances."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import cgk, queries
from flowloom.llm.decontamination import (
    ItemIndex,
    MatchRule,
    drop_contaminated,
    find_benchmark_items,
)
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

ITEMS = [
    random_text(f"item {item_id}", num_words)
    for item_id, num_words in enumerate([6, 11, 15, 23, 40, 57, 130])
]
SYMBOLS = st.integers(1, 3)


def infix_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_token != text_token),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["changed"], ["added", words[i]]])
    return words


def make_item_index(items, rule=MatchRule()):
    return ItemIndex(pa.table({"item_id": range(len(items)), "text": items}), rule)


def make_benchmark(spark, rows):
    return local_table(spark, rows, "item_id long, text string")


@given(st.lists(SYMBOLS, min_size=1, max_size=8), st.lists(SYMBOLS, max_size=12))
def test_vectorized_distance_matches_reference(pattern, text):
    [distance] = cgk.infix_distances(np.array([pattern]), np.array([text]))
    assert distance == infix_distance(pattern, text)


def test_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1, 2**32, (2, 300), np.uint32)
    sequences = np.array([original, np.roll(original, 1), unrelated])
    embeddings = cgk.RandomWalks.draw(31, 300, rng).embed(sequences)
    _, shifted_distance, unrelated_distance = np.median(
        (embeddings != embeddings[..., :1]).sum(axis=0), axis=0
    )
    assert shifted_distance < 60 and unrelated_distance > 500


def test_recall_meets_target_at_edit_threshold():
    rng = random.Random(1)
    injected_items = [
        (item_id, item.split()) for item_id, item in enumerate(ITEMS)
    ] * 60
    texts = [
        [
            *random_text(i, i % 9).split(),
            *apply_random_edits(words, len(words) // 5, rng),
            *["end"] * (i % 3),
        ]
        for i, (_, words) in enumerate(injected_items)
    ]
    results = make_item_index(ITEMS).search(pa.array(map(" ".join, texts))).to_pylist()
    for matches, (item_id, words), text in zip(results, injected_items, texts):
        assert matches in (
            [],
            [{"item_id": item_id, "edits": infix_distance(words, text)}],
        )
    assert sum(map(bool, results)) >= 0.99 * len(results)


def test_texts_above_edit_threshold_do_not_match():
    words = ITEMS[4].split()
    heavily_edited = ["changed" if i % 4 == 0 else word for i, word in enumerate(words)]
    texts = [
        heavily_edited,
        words[:20],
        words[20:],
        words[::-1],
        words[20:] + words[:20],
    ]
    assert make_item_index(ITEMS).search(
        pa.array(map(" ".join, texts))
    ).to_pylist() == [[]] * len(texts)


def test_search_handles_case_punctuation_and_cjk_text():
    index = make_item_index(
        ["Was ist 3 + 4? Erkläre es ganz genau.", "今天天气很好我们去公园散步"]
    )
    texts = pa.array(
        [
            "…WAS  ist\n3+4 — ERKLÄRE «es» ganz genau!",
            "他说：今天天气不好，我们去公园散步。",
        ]
    )
    expected = [[{"item_id": 0, "edits": 0}], [{"item_id": 1, "edits": 1}]]
    assert index.search(texts).to_pylist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, block_bytes):
    items = [
        *enumerate(ITEMS),
        (2, ITEMS[2]),
        (20, ITEMS[2]),
        (21, None),
        (22, ""),
        (23, "one"),
    ]
    items += [(None, random_text("nameless", 9))]
    expected_matches = {
        f"{random_text('long', 200_000)} {ITEMS[3]}": [3],
        f"{ITEMS[5]}\n{ITEMS[2]} {ITEMS[5]}": [2, 5, 20],
        random_text("nameless", 9): [None],
    }
    texts = [*EDGE_CASE_TEXTS, *expected_matches, *list(expected_matches)[1:]]
    conflicting_cols = ("found", "text_key", "item_id")
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), *conflicting_cols, "benchmark_items"
    )
    rows = find_benchmark_items(
        docs_df, make_benchmark(spark, items), block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(texts) and conflicting_columns_preserved(
        rows, *conflicting_cols
    )
    for row in rows:
        assert [match.item_id for match in row.benchmark_items] == expected_matches.get(
            row.text, []
        )


def test_drop_contaminated_avoids_shuffle_and_handles_empty_inputs(spark):
    docs_df = make_documents(spark, [ITEMS[1], None])
    benchmark_df = make_benchmark(spark, enumerate(ITEMS))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert "Exchange" not in get_executed_plan(clean_df) and clean_df.collect() == [
        (1, None)
    ]
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 2
    assert drop_contaminated(make_documents(spark, []), benchmark_df).count() == 0


def test_job_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(item["text"]) for item in read_table_rows(sample_dir, "benchmark")
    ]
    docs = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    rows = queries.flag_benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    shingles = [
        item[i : i + 25] for item in items for i in range(0, len(item) - 25, 10)
    ]
    assert all(
        any(shingle in docs[doc_id] for shingle in shingles)
        for doc_id in flagged_ids - exact_match_ids
    )
