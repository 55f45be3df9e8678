"""Tests for language identification."""

import math
import zlib

import pytest

from flowloom.llm import language, queries
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

# Synthetic languages, distinguished by their alphabets.
LETTERS = {"aa": "aeiklmnt", "bb": "aeobdgrt", "ru": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 60, LETTERS[lang]), lang)
        for lang in ("bb", "ru")
        for seed in range(25)
    ]
    rows += [(random_text(seed, 60, LETTERS["aa"]), "aa") for seed in range(600)]
    rows += [(None, "aa"), ("12 34", "digits"), ("no label", None), *[rows[0]] * 50]
    training_df = local_table(spark, rows, "text string, lang string")
    return language.fit_language_model(
        with_conflicting_columns(training_df, "turn", "draw"), max_rows=90
    )


def test_kernel_equals_normalized_shared_ngram_count():
    def extract_ngrams(text):
        return {
            f"{text}   "[i : i + size] for i in range(len(text)) for size in range(1, 5)
        }

    first, second = " the cat sat", " that hat"
    landmark = language.ngram_presence([second])
    [[kernel]] = language.project_passages(
        [first], landmark.T / math.sqrt(landmark.sum())
    )
    shared_count = len(extract_ngrams(first) & extract_ngrams(second))
    assert kernel == pytest.approx(
        shared_count
        / math.sqrt(len(extract_ngrams(first)) * len(extract_ngrams(second)))
    )


def test_identifies_rare_languages_and_scores_full_text(spark, model):
    expected = {
        random_text("new", 12, alphabet): lang for lang, alphabet in LETTERS.items()
    }
    expected[
        f"{random_text(1, 3000, LETTERS['aa'])} {random_text(2, 200_000, LETTERS['bb'])}"
    ] = "bb"
    expected |= dict.fromkeys([None, "", " \n", "123 !? 😀"], "und")
    docs_df = with_conflicting_columns(
        make_documents(spark, [*expected, None]), "guess", "score", "lang", "lang_pred"
    )
    predictions_df = language.identify_language(docs_df, model)
    rows = predictions_df.collect()
    assert model.languages == tuple(LETTERS) and len(rows) == len(expected) + 1
    assert {row.text: row.lang_pred for row in rows} == expected
    assert all(
        0.5 < r.lang_score <= 1 or (r.lang_pred, r.lang_score) == ("und", 0)
        for r in rows
    )
    assert conflicting_columns_preserved(
        rows, "guess", "score", "lang"
    ) and "Exchange" not in get_executed_plan(predictions_df)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        random_text(1, 30, alphabet) for alphabet in (*LETTERS.values(), "αβγδεζηθ")
    ] + [None]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "guess")
    assert (
        language.filter_by_language(docs_df, model).collect() == docs_df.collect()[:3]
    )
    assert (
        language.filter_by_language(docs_df, model, languages=["ru"]).collect()
        == docs_df.collect()[2:3]
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = language.fit_language_model(
        local_table(spark, [], "text string, lang string")
    )
    predictions_df = language.identify_language(
        make_documents(spark, ["words"]), untrained_model
    )
    assert predictions_df.collect() == [(0, "words", "und", 0.0)]
    assert (
        language.identify_language(make_documents(spark, []), untrained_model).collect()
        == []
    )


def test_job_is_accurate_on_held_out_samples(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = queries.predict_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
