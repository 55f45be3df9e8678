"""Tests for weighted source mixing: target allocation, scheduling and document usage."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.mixing import mix_sources, allocate_by_weight, assign_source_slots
from flowloom.llm.stages import stepped_weights
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    conflicting_columns_preserved,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)

SCHEMA = "doc_id long, source string, text string"
CONFLICTING_COLUMNS = ("document", "times", "size", "taken")
WEIGHTS = {"big": 1, "small": 5, None: 2, "blank": 1}
ROWS = [
    *[(doc_id, "big", random_text(doc_id, 20 + doc_id % 50)) for doc_id in range(200)],
    *[(doc_id, "small", random_text(doc_id, 30)) for doc_id in range(200, 210)],
    *[
        (300, None, random_text("long", 4000)),
        (None, None, "no key at all"),
        (301, "unwanted", "a b"),
    ],
    *[(400, "small", "a repeated row")] * 2,
    *[(500, "blank", None), (501, "blank", " "), (502, "big", "")],
]


def redistribute_targets(total, sizes, weights):
    capped = set()
    while True:
        remaining = total - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = with_conflicting_columns(
        local_table(spark, ROWS, SCHEMA), *CONFLICTING_COLUMNS
    )
    return mix_sources(docs_df, WEIGHTS, block_words=16)


@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=9))
def test_targets_match_iterative_redistribution(counts):
    sizes = {str(i): count for i, count in enumerate(counts)}
    weights = stepped_weights(list(sizes))
    expected = redistribute_targets(sum(counts), sizes, weights)
    assert allocate_by_weight(sum(counts), sizes, weights, 3) == pytest.approx(expected)


def test_every_schedule_prefix_approximates_weights(spark, as_if_large):
    targets = [5000.0, 0.0, 2900.0, 100.0]
    block_counts = Counter()
    for slot, source, block in sorted(assign_source_slots(spark, targets, 1).collect()):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[i] - (slot + 1) * target / 8000) < 5
            for i, target in enumerate(targets)
        )
    assert block_counts.total() == 8000 and not block_counts[1]


def test_source_usage_approximates_targets_within_three_epochs(mix):
    rows = mix.usage().collect()
    assert Counter((r.key, r.source, r.size) for r in rows) == Counter(
        (doc_id, source, len(split_on_whitespace(text)))
        for doc_id, source, text in ROWS
    )
    assert all(row.taken <= 3 * row.size for row in rows)
    for source, target in {(row.source, row.target) for row in rows}:
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 4 * 16
        )
        assert (target == 0) == (source in ("blank", "unwanted"))
    assert all(
        row.target == 3 * row.source_size for row in rows if row.source == "small"
    )


def test_each_slot_is_filled_contiguously_from_one_source(mix):
    slots = defaultdict(list)
    for segment in mix.schedule.orderBy("slot", "slot_offset").collect():
        assert segment.slot_offset == sum(
            previous.words for previous in slots[segment.slot]
        )
        assert (
            0
            <= segment.first_word
            < segment.first_word + segment.words
            <= segment.size * segment.copies
        )
        slots[segment.slot].append(segment)
    assert all(
        len({segment.source for segment in segments}) == 1
        for segments in slots.values()
    )
    assert (
        sum(
            sum(segment.words for segment in segments) != 16
            for segments in slots.values()
        )
        <= 1
    )
    read_order = [
        segment.key
        for segments in slots.values()
        for segment in segments
        if segment.source == "big"
    ]
    assert read_order != sorted(read_order)


def test_resampling_drops_or_repeats_whole_documents(mix):
    rows = mix.documents().collect()
    expected = Counter()
    for row in mix.usage().filter("size > 0").collect():
        expected[row.key] += int(row.taken / row.size + 0.5)
    assert Counter(row.doc_id for row in rows) == expected
    assert {row[:3] for row in rows} <= set(ROWS) and conflicting_columns_preserved(
        rows, *CONFLICTING_COLUMNS
    )


def test_mix_is_independent_of_input_order_and_partitioning(spark, mix, as_if_large):
    reordered_df = local_table(spark, ROWS[::-1], SCHEMA).repartition(3)
    reordered_mix = mix_sources(reordered_df, WEIGHTS, block_words=16)
    assert Counter(reordered_mix.usage().collect()) == Counter(mix.usage().collect())


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(local_table(spark, [], SCHEMA), stepped_weights).usage().collect()
        == []
    )


def test_job_meets_targets_on_sample_data(spark, sample_dir):
    sizes, sampled_words = Counter(), Counter()
    for doc in read_table_rows(sample_dir, "documents"):
        sizes[doc["source"]] += len(split_on_whitespace(doc["text"]))
    targets = redistribute_targets(sizes.total(), sizes, stepped_weights(sorted(sizes)))
    for row in queries.mix_to_weights(spark, sample_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.03)
