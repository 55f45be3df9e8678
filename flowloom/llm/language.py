"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length 1 to 4 shared by two
passages, divided by the geometric mean of their distinct n-gram counts. It is approximated using
Nyström landmarks, and a one-vs-rest ridge regression is fitted for each language.

Presence features saturate on long texts, so the full text is split into passages and their scores
are combined in a length-weighted average.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
)

from flowloom.functions.hashing import keyed_hash
from flowloom.functions.values import unique_column_name
from flowloom.llm.batches import Batches, map_texts
from flowloom.llm.columns import quoted_col
from flowloom.llm.staging import stage_table
from flowloom.operators.sizing import look_up, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
PASSAGE_CHARS = 1000

_BUCKET_BITS = 14
_HASH_FACTOR = np.uint32(0x9E3779B1)
_PASSAGES_PER_BATCH = 64
_TRAINING_TASKS = 8

# Augment training with excerpts of these lengths so short and long texts get comparable scores.
_EXCERPT_CHARS = (12, 25, 50, 100, 250)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one weight per n-gram hash bucket and language.

    The kernel is an inner product of presence vectors, so the product of the landmarks and their
    dual coefficients is precomputed. Scoring a batch of passages takes one matrix multiplication.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            raw_scores = self._outputs(_normalise_texts(texts.filter(has_letters)))
            labels[has_letters] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[has_letters] = raw_scores.max(axis=1).clip(0, 1).round(4)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _outputs(self, texts: Sequence[str]) -> np.ndarray:
        raw_scores = np.zeros((len(texts), len(self.languages)))
        weighted_passages = (
            (text_index, len(passage) / len(text), passage)
            for text_index, text in enumerate(texts)
            for passage in _split_passages(text)
        )
        for batch in batched(weighted_passages, _PASSAGES_PER_BATCH):
            text_indices, length_weights, passages = zip(*batch)
            passage_scores = project_passages(passages, self.weights)
            np.add.at(
                raw_scores,
                list(text_indices),
                passage_scores * np.array(length_weights)[:, None],
            )
        return raw_scores


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_rows: int = 4000,
    num_landmarks: int = 384,
    ridge_penalty: float = 0.05,
    seed: int = 42,
) -> LanguageModel:
    """Train a classifier on at most ``max_rows`` full texts, sampled evenly across languages.

    Rows with a null language or a text without letters are excluded, and the rest are deduplicated.
    If no rows remain, the returned model has no languages.
    """
    sample_df = stage_table(
        _sample_training_data(labelled_df, text_col, language_col, max_rows, seed),
        "language-sample",
    )
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0), np.float32))

    basis = _build_landmark_vectors(sample_df, num_landmarks)
    sum_partition = partial(_sum_normal_equations, basis=basis, languages=languages)
    partial_sums = (
        sample_df.repartition(_TRAINING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums).reshape(len(basis), -1) for row in partial_sums)
    gram, targets = np.hsplit(sums, [len(basis)])
    unit_basis = _normalise_rows(basis)
    dual_coefs = np.linalg.lstsq(
        gram + ridge_penalty * (unit_basis @ unit_basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, unit_basis.T @ dual_coefs.astype(np.float32))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``lang_score`` (0 to 1) columns.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the first language in code point order. Rows are scored independently
    without a shuffle, so duplicate rows and other columns are preserved. Empty input produces an
    empty result.
    """
    prediction = map_texts(
        quoted_col(text_col), model.predict, "lang string, score double"
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.25,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) scoring at least ``min_score``.

    Rows are returned unchanged. Texts that :func:`identify_language` labels ``und`` are always
    dropped.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction_col = unique_column_name(docs, "guess")
    return (
        docs.withColumn(
            prediction_col,
            map_texts(quoted_col(text_col), model.predict, "lang string, score double"),
        )
        .filter(
            col(prediction_col)["lang"].isin(sorted(allowed_languages))
            & (col(prediction_col)["score"] >= min_score)
        )
        .drop(prediction_col)
    )


def ngram_presence(passages: Sequence[str]) -> np.ndarray:
    """Return a binary vector per passage, with 1 in the hash bucket of each n-gram it contains."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        (padding.join(passages) + padding * 2).encode("utf-32-le"), np.uint32
    )
    # N-grams that start in the padding after a passage go to an extra row that is discarded.
    row_indices = np.column_stack(
        [np.arange(len(passages)), np.full(len(passages), len(passages))]
    )
    lengths = np.array([(len(passage), len(padding)) for passage in passages])
    row_offsets = np.repeat(row_indices.ravel() << _BUCKET_BITS, lengths.ravel())

    presence = np.zeros((len(passages) + 1) << _BUCKET_BITS, np.float32)
    hashes = np.ones(len(row_offsets), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[shift : shift + len(hashes)]
        ) * _HASH_FACTOR
        presence[row_offsets + (hashes >> (32 - _BUCKET_BITS))] = 1
    return presence.reshape(len(passages) + 1, -1)[:-1]


def project_passages(passages: Sequence[str], matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalised presence vectors of non-empty passages by ``matrix``."""
    presence = ngram_presence(passages)
    return presence @ matrix / np.sqrt(presence.sum(axis=1, keepdims=True))


def _normalise_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True, dtype=np.float32))


def _normalise_texts(texts: pa.Array) -> list[str]:
    """Lowercase each text, replace runs of non-letters with spaces, and prepend a space."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    return [f" {text}" for text in cleaned.to_pylist()]


def _split_passages(text: str) -> list[str]:
    size = math.ceil(len(text) / math.ceil(len(text) / PASSAGE_CHARS))
    return [text[start : start + size] for start in range(0, len(text), size)]


def _sample_training_data(
    labelled_df: DataFrame, text_col: str, language_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample distinct (``text``, ``lang``) rows, with ``turn`` as the row number per language."""
    valid_df = labelled_df.select(
        make_valid_utf8(quoted_col(text_col)).alias("text"),
        quoted_col(language_col).cast("string").alias("lang"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn(
        "draw", pmod(keyed_hash(seed, "language", "text"), lit(2**52))
    )
    language_counts = materialize(
        valid_df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    # Downsample each language to slightly above its quota before shuffling any text.
    oversampled_quota = 1.25 * max_rows / max(language_counts.rows, 1) + 10
    return (
        look_up(valid_df, language_counts, ["lang"], "inner")
        .filter(col("draw") / 2**52 * col("texts") < oversampled_quota)
        .select("text", "lang", "draw")
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .orderBy("turn", "lang")
        .limit(max_rows)
        .drop("draw")
    )


def _build_landmark_vectors(sample_df: DataFrame, num_landmarks: int) -> np.ndarray:
    """Build presence vectors from passages of varying length, selected round-robin by language."""
    lengths = lit([*_EXCERPT_CHARS[2:], PASSAGE_CHARS])
    length = lengths[col("turn") % F.size(lengths)]
    start = greatest(floor((F.length("text") - length) / 2), lit(0)).cast("int") + 1
    landmarks_df = (
        sample_df.orderBy("turn", "lang")
        .limit(num_landmarks)
        .select(substring("text", start, length))
    )
    return ngram_presence(
        _normalise_texts(pa.array([row[0] for row in landmarks_df.collect()]))
    ).astype(bool)


def _iter_training_examples(
    batches: Batches, languages: Sequence[str]
) -> Iterator[tuple[str, int]]:
    label_ids = {language: label_id for label_id, language in enumerate(languages)}
    for batch in batches:
        for text, language in zip(
            _normalise_texts(batch["text"]), batch["lang"].to_pylist()
        ):
            for index, passage in enumerate(_split_passages(text), len(text)):
                yield passage, label_ids[language]
                yield passage[: _EXCERPT_CHARS[index % len(_EXCERPT_CHARS)]], label_ids[
                    language
                ]


def _sum_normal_equations(
    batches: Batches, basis: np.ndarray, languages: Sequence[str]
) -> Batches:
    """Yield one partition's sum of K'[K Y], where K is the example-by-landmark kernel matrix."""
    unit_basis = _normalise_rows(basis).T
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batched(
        _iter_training_examples(batches, languages), 4 * _PASSAGES_PER_BATCH
    ):
        passages, label_ids = zip(*batch)
        kernel = project_passages(passages, unit_basis).astype(np.float64)
        targets = np.equal.outer(label_ids, np.arange(len(languages)))
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})
