"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import queries, suffix_ranks
from flowloom.llm.repeats import remove_repeats
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)


def find_repeated_spans(texts, length):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    spans_per_text = []
    for text in texts:
        spans = []
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        spans_per_text.append(spans)
    return spans_per_text


def remove_spans(text, spans):
    buffer = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del buffer[start:stop]
    return bytes(buffer)


def assert_repeated_spans_removed(rows, texts, length):
    expected = dict(zip(texts, find_repeated_spans(texts, length)))
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert list(map(tuple, row.removed_spans)) == expected[row.text]
        assert row.kept_bytes == remove_spans(row.text, expected[row.text])


def test_removes_repeated_spans_at_exact_byte_offsets(spark):
    source = random_text("source", 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "xy" * 400,
        "é" * 150,
        "short copy",
        "short copy",
    ]
    texts += [random_text("copy", 80)] * 3 + [
        random_text("clean", 300),
        random_text("long", 200_000) + source[:900],
    ]
    for i, size in enumerate([150, 199, 200, 201, 230, 260, 299, 300, 350, 420, 700]):
        passage = source[1000 * i :][:size]
        texts += [
            f"{random_text(size, 40)}<{passage}>{random_text(-size - 0.5, 9)}",
            f"{passage}|end",
        ]
    intra_doc_repeat = random_text("inner", 60)
    texts += [
        f"{intra_doc_repeat} and {intra_doc_repeat}",
        source[12_000:12_120],
        source[12_120:12_240],
    ]
    texts += [source[12_000:12_240]]
    conflicting_columns = ("text_key", "spans", "start", "rank")
    docs_df = local_table(
        spark, [(None, text) for text in texts], "doc_id long, text string"
    )
    rows = remove_repeats(
        with_conflicting_columns(docs_df, *conflicting_columns, "kept_bytes")
    ).collect()
    assert_repeated_spans_removed(rows, texts, 200)
    assert conflicting_columns_preserved(rows, *conflicting_columns)


def test_merges_runs_across_batch_and_partition_boundaries(
    spark, configure, as_if_large
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    configure({"spark.sql.shuffle.partitions": "3"})
    rng = random.Random(7)
    frequent_text = random_text("hot", 12)
    texts = [
        "".join(rng.choices("ab", weights=[3, 1], k=rng.randint(0, 300)))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(i, 3)}{frequent_text[i % 30 : 50 + i % 17]}{random_text(-i - 0.5, 3)}"
        for i in range(150)
    ]
    assert_repeated_spans_removed(
        remove_repeats(make_documents(spark, texts), length=21).collect(), texts, 21
    )


def test_prefix_doubling_alone_finds_repeats_above_threshold(spark):
    long_repeat = random_text("shared", 400)
    short_repeat = random_text("nearly", 100)[:190]
    texts = [
        f"{random_text(i, 90)}{i}{long_repeat}{i}{random_text(i + 9, 90)}{i}{short_repeat}{i}"
        for i in range(2)
    ]
    texts_df = local_table(
        spark, enumerate(map(str.encode, texts)), "text_no long, text binary"
    )
    ties = suffix_ranks.double_prefixes(
        suffix_ranks.rank_seeds(texts_df, 200), 200
    ).collect()
    for text_no, start, covered in ties:
        assert covered >= 200 and texts[text_no][start : start + covered] in long_repeat
    covered = {
        offset
        for t in ties
        if t.text_no == 0
        for offset in range(t.start, t.start + t.covered)
    }
    assert len(covered) > len(long_repeat) - 400


@given(
    st.binary(max_size=60), st.binary(min_size=24, max_size=24), st.binary(max_size=60)
)
def test_window_anchor_is_position_independent(prefix, window, suffix):
    [relative_anchor], _ = suffix_ranks.find_anchors(window, 24)
    anchors, window_starts = suffix_ranks.find_anchors(prefix + window + suffix, 24)
    assert anchors[window_starts <= len(prefix)][-1] == len(prefix) + relative_anchor


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    docs = read_table_rows(tiny_dir, "documents")
    expected = set()
    for doc, spans in zip(
        docs, find_repeated_spans([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        kept_bytes = remove_spans(doc["text"], spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add((doc["doc_id"], size, size - len(kept_bytes), len(spans), digest))
    assert (
        set(map(tuple, queries.cut_repeated_passages(spark, tiny_dir).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_rejects_repeat_length_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        remove_repeats(make_documents(spark, []), length=8)
