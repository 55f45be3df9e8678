"""Tests for the additive model and the quality classifier built on it."""

import math

import numpy as np
import pytest

from flowloom.llm import queries
from flowloom.llm.additive_model import BoostingConfig, fit_additive_model
from flowloom.llm.quality import (
    fit_quality_model,
    extract_surface_features,
    score_quality,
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

LABELS_SCHEMA = "doc_id long, quality int"


def train_and_evaluate(features, labels, config):
    model = fit_additive_model(features[:2000], labels[:2000].astype(float), config)
    return model, np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])


def test_main_effects_learn_nonlinear_relationship():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    features[:, 2] = 7
    model, accuracy = train_and_evaluate(
        features, abs(features[:, 1]) < 0.4, BoostingConfig(pairs=0)
    )
    assert accuracy > 0.96 and np.ptp(model.tables[(1,)]) > 5 * np.ptp(
        model.tables[(0,)]
    )


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    assert train_and_evaluate(features, labels, BoostingConfig(pairs=0))[1] < 0.6
    model, accuracy = train_and_evaluate(features, labels, BoostingConfig(pairs=1))
    assert accuracy > 0.93 and (1, 3) in model.tables


def test_surface_features_match_expected_values():
    features = extract_surface_features(b"Buy buy NOW!!\n\n$$$ 1234.\nBuy buy NOW!!")
    assert features.log_words == pytest.approx(math.log(9))
    assert (
        features.distinct_words
        == features.commonest_word
        == 2 * features.doubled_words
        == 0.5
    )
    assert (features.distinct_lines, features.symbols) == pytest.approx((2 / 3, 3 / 38))
    assert not any(extract_surface_features(b""))


def test_training_and_scoring_handle_edge_cases(spark):
    # The negative examples are synthetic spam.
    texts = [
        random_text(n, 40) + "." if n % 2 else random_text(n, 40).replace(" ", "$$$ ")
        for n in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (None, 0),
        (120, None),
        (999, 0),
    ]
    train_df = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        "key",
        "good",
        "features",
        "quality",
    )
    model = fit_quality_model(
        train_df, local_table(spark, labels, LABELS_SCHEMA), max_rows=100
    )

    clean_text = random_text("good", 40) + "."
    spam_text = random_text("bad", 100_000).replace(" ", "$$$ ")
    test_df = with_conflicting_columns(
        make_documents(spark, [clean_text, clean_text, spam_text, *EDGE_CASE_TEXTS]),
        "score",
        "quality_score",
    )
    rows = score_quality(test_df, model).collect()
    scores = {row.text: row.quality_score for row in rows}
    assert len(rows) == 3 + len(EDGE_CASE_TEXTS) and conflicting_columns_preserved(
        rows, "score"
    )
    assert (
        scores[clean_text] > 0.8
        and scores[spam_text] < 0.2
        and scores[None] == scores[""]
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_documents(spark, []), local_table(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_documents(spark, ["a"]), model).collect() == [
        (0, "a", 0.5)
    ]
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = queries.predict_quality(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert is_correct and sum(is_correct) >= 0.85 * len(is_correct)
