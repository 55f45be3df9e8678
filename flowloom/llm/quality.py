"""Text quality classification using an additive model over surface features."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowloom.functions.hashing import keyed_hash
from flowloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from flowloom.llm.batches import map_texts
from flowloom.llm.columns import quoted_col
from flowloom.operators.sizing import materialize

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>=+^~_@{}[]\\/",
    ".,;:",
    "!?",
)
_CLASS_MEMBERS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')


class SurfaceFeatures(NamedTuple):
    """Classifier features for one text. All are ratios except the counts, lengths and entropy."""

    log_words: float
    mean_word_bytes: float
    log_words_per_line: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    short_words: float
    distinct_lines: float
    sentence_lines: float
    byte_entropy: float
    capitals: float
    digits: float
    symbols: float
    pauses: float
    exclamations: float


def extract_surface_features(text: bytes) -> SurfaceFeatures:
    """Extract features from a full UTF-8 text. All values are finite, and 0 for empty text."""
    words = text.lower().split()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_total = max(len(words), 1)
    line_total = max(len(lines), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return SurfaceFeatures(
        math.log1p(len(words)),
        word_lengths.sum() / word_total,
        math.log1p(len(words) / line_total),
        len(word_counts) / word_total,
        max(word_counts.values(), default=0) / word_total,
        sum(map(operator.eq, words, words[1:])) / word_total,
        np.count_nonzero(word_lengths <= 3) / word_total,
        len(set(lines)) / line_total,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / line_total,
        -(nonzero_freqs @ np.log2(nonzero_freqs)),
        *(_CLASS_MEMBERS @ byte_freqs),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 42,
) -> AdditiveModel:
    """Fit a classifier for the 0/1 ``label`` on a uniform sample of at most ``max_rows`` texts.

    Rows of ``labels`` with a null label, a null key or no matching document are ignored, and
    duplicate rows count once. With no usable labels, the model scores every text 0.5.
    """

    def sample_distinct(df: DataFrame) -> DataFrame:
        sort_key = keyed_hash(seed, "quality", "key")
        return df.distinct().orderBy(sort_key, *df.columns).limit(max_rows)

    valid_labels = labels.select(
        quoted_col(key).alias("key"), (quoted_col(label) != 0).alias("good")
    ).dropna()
    texts = docs.select(quoted_col(key).alias("key"), quoted_col(text).alias("text"))
    examples = texts.join(
        materialize(sample_distinct(valid_labels)).for_join(), "key"
    ).select(
        "key",
        "good",
        map_texts(col("text"), _build_feature_lists, "array<double>").alias("features"),
    )
    train_table = sample_distinct(examples).toArrow()
    features = train_table["features"].combine_chunks().flatten().to_numpy()
    targets = train_table["good"].to_numpy().astype(float)
    return fit_additive_model(
        features.reshape(-1, len(SurfaceFeatures._fields)), targets, boosting
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``quality_score``, the predicted probability of label 1.

    Null text is treated as empty. Each score depends only on the row's full text, so no shuffle is
    needed and identical texts score the same. Duplicate rows and other columns are preserved, and
    empty input returns no rows.
    """
    score = map_texts(quoted_col(text), partial(_score_texts, model), "double")
    return docs.withColumn("quality_score", score)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    features = [
        extract_surface_features(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.array(features, float).reshape(len(texts), len(SurfaceFeatures._fields))


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(_build_feature_matrix(texts).tolist(), pa.list_(pa.float64()))


def _score_texts(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(_build_feature_matrix(texts)))
