"""Tests for SimHash fingerprints and near-duplicate grouping against an all-pairs reference."""

import itertools
import random
import re

import pytest
import xxhash

from flowloom.llm import queries, simhash
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)


def fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C",
        "x y z " * 5,
        random_text("long", 70_000),
    ]
    docs_df = make_documents(spark, texts)
    rows = docs_df.select("doc_id", simhash.simhash(docs_df.text)).collect()
    assert {doc_id: value % 2**64 for doc_id, value in rows} == dict(
        enumerate(map(fingerprint, texts))
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("free", [simhash.ALL_BITS, 0b1011_0110_0001])
def test_covering_masks_guarantee_collision_within_hamming_radius(free, radius):
    masks = simhash.build_covering_masks(free, radius)
    bits = [1 << position for position in range(64) if free >> position & 1]
    assert all(mask and not mask & ~free for mask in masks)
    for flipped_bits in itertools.combinations(bits, radius):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(3)
    fingerprints = {rng.getrandbits(63) for _ in range(50)}
    for centre in (-(2**62) - 12345, 987654321):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(24), 3))
            for _ in range(150)
        }
    fingerprints_df = local_table(spark, zip(fingerprints), "fingerprint long")
    edges = simhash.link_fingerprints(fingerprints_df, radius=2, max_bucket=8).collect()
    expected = find_near_duplicate_pairs({value: value for value in fingerprints}, 2)
    assert {frozenset(edge) for edge in edges} <= set(map(frozenset, expected))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, queries.group_by_simhash(spark, sample_dir).collect()))
        == expected
    )
    assert len(set(components.values())) < len(components)


def test_groups_near_duplicates_transitively(spark):
    texts = [random_text("chain", 1500)]
    for seed in range(60):
        candidate = f"{texts[-1]} {random_text(seed, 3)}"
        if 0 < (fingerprint(candidate) ^ fingerprint(texts[-1])).bit_count() <= 2:
            texts.append(candidate)
    assert (fingerprint(texts[0]) ^ fingerprint(texts[-1])).bit_count() > 2
    rows = sorted(
        simhash.group_near_duplicates(
            make_documents(spark, [*texts, "other"])
        ).collect()
    )
    assert [row.component_id for row in rows] == [0] * len(texts) + [len(texts)]


def test_deduplication_keeps_first_document_per_group(spark, as_if_large):
    text = random_text("original", 5000)
    near_duplicate = f"{text} indeed"
    assert (fingerprint(text) ^ fingerprint(near_duplicate)).bit_count() <= 2
    rows = [
        (5, text.upper()),
        (3, text),
        (3, text),
        (9, near_duplicate),
        (None, text),
        (1, "something else"),
    ]
    rows += [
        (7, None),
        (8, " "),
        (5, "shares only its key"),
        *[(None, "has no key")] * 2,
    ]
    conflicting_columns = (
        "fingerprint",
        "component_id",
        "document",
        "key",
        "count",
        "is_first",
        "_salt",
    )
    docs_df = with_conflicting_columns(
        local_table(spark, rows, "doc_id long, text string"), *conflicting_columns
    )
    deduped_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert sorted((row.doc_id for row in deduped_rows), key=str) == [1, 3, 5, 7, None]
    assert set(deduped_rows) <= set(
        docs_df.collect()
    ) and conflicting_columns_preserved(deduped_rows, *conflicting_columns)


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(make_documents(spark, [])).collect() == []
