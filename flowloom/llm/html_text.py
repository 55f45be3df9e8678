"""Extract the main text of web pages by classifying their text blocks.

Following Kohlschütter, Fankhauser and Nejdl (2010), a decision tree classifies each block using the
word count and link density of the block and its two neighbours. These features cannot distinguish
a one-line paragraph from an advert, or a long comment from the article, so the tree also uses the
zone inferred from the markup.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from importlib import resources
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowloom.llm.batches import expand_counts, map_texts
from flowloom.llm.columns import quoted_col
from flowloom.llm.decision_tree import DecisionTree, fit_decision_tree
from flowloom.llm.html_blocks import (
    MIN_CONTENT_FRACTION,
    Block,
    Zone,
    extract_text_blocks,
)
from flowloom.operators.sizing import collect_bounded

LABELLED_COLUMNS = (
    "page",
    "position",
    "zone",
    "heading",
    "words",
    "linked_words",
    "main",
)
FEATURES = (
    "standing",
    "heading",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)


def fit_block_tree(
    labelled_df: DataFrame | None = None,
    max_rows: int = 100_000,
    max_depth: int = 5,
    min_samples_leaf: int = 3,
) -> DecisionTree:
    """Train a main-text classifier on a table of at most ``max_rows`` labelled blocks.

    ``labelled_df`` must contain :data:`LABELLED_COLUMNS`. Rows with a null in any of them are
    dropped, and the rest are deduplicated. It defaults to ``labelled_blocks.csv``, a hand-curated
    dataset of common page layouts.

    To support pages without semantic markup, the data is augmented with a copy of each page with
    its zones cleared. The tree splits on the zone score (``standing``) first, so these copies do
    not degrade predictions for blocks with zone information.
    """
    if labelled_df is None:
        csv_text = (
            resources.files(__package__)
            .joinpath("labelled_blocks.csv")
            .read_text("utf-8")
        )
        rows = csv.DictReader(csv_text.splitlines())
    else:
        valid_df = labelled_df.select(*LABELLED_COLUMNS).dropna().distinct()
        rows = [
            row.asDict()
            for row in collect_bounded(valid_df, "labelled blocks", max_rows)
        ]
    pages, labels = _parse_labelled_pages(rows)
    unmarked_pages = [
        [block._replace(zone=Zone.UNMARKED) for block in page] for page in pages
    ]
    features, labels = extract_block_features(pages + unmarked_pages), np.tile(
        labels, 2
    )

    def fit_subtree(zone_score: int) -> DecisionTree:
        mask = features[:, 0] == zone_score
        subtree = fit_decision_tree(
            features[mask], labels[mask], max_depth, min_samples_leaf
        )
        return subtree if mask.any() else DecisionTree(zone_score >= 0)

    return DecisionTree(
        True,
        0,
        -0.5,
        fit_subtree(-1),
        DecisionTree(True, 0, 0.5, fit_subtree(0), fit_subtree(1)),
    )


def extract_main_text(
    pages: DataFrame,
    tree: DecisionTree | None = None,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add ``output_col`` with all of a page's main-text blocks, space-separated in document order.

    HTML entities are decoded and whitespace is collapsed. Null pages, empty pages and pages without
    main text produce an empty string. Malformed HTML is parsed on a best-effort basis. Rows are
    processed independently without a shuffle, so duplicate rows and other columns are preserved.
    An existing ``output_col`` is overwritten. Empty input produces an empty result.
    """
    extract = partial(_extract_main_texts, tree or fit_block_tree())
    return pages.withColumn(
        output_col, map_texts(quoted_col(html_col), extract, "string")
    )


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Compute :data:`FEATURES` for each block, zero-padding neighbour features at page boundaries.

    ``standing`` is the zone score: 1 for the page's marked main zone, -1 for a lower-ranked zone,
    and 0 when the markup is inconclusive.
    """
    block_stats = [
        (zone_score, block.heading, block.words, block.linked_words)
        for page in pages
        for block, zone_score in zip(page, _score_zones(page))
    ]
    zone_score, heading, words, linked_words = (
        np.array(block_stats, float).reshape(-1, 4).T
    )
    _, positions = expand_counts(np.array([len(page) for page in pages], int))
    features = np.array([words, linked_words / np.maximum(words, 1)])
    prev_features = np.roll(features, 1, axis=1) * (positions > 0)
    next_features = np.roll(features * (positions > 0), -1, axis=1)
    return np.column_stack(
        [zone_score, heading, *features, *prev_features, *next_features]
    )


def _score_zones(page: Sequence[Block]) -> list[int]:
    """Score blocks against the main zone: the highest-ranked one with a title or enough body text."""
    word_counts = Counter()
    for block in page:
        word_counts[block.zone] += block.words - block.linked_words
    word_threshold = MIN_CONTENT_FRACTION * (
        word_counts.total() - word_counts[Zone.FURNITURE]
    )
    eligible_zones = [
        block.zone
        for block in page
        if block.heading == 1 or word_counts[block.zone] > word_threshold
    ]
    main_zone = max([Zone.UNMARKED, *eligible_zones])
    return [
        -1 if block.zone < main_zone else int(block.zone == main_zone != Zone.UNMARKED)
        for block in page
    ]


def _parse_labelled_pages(
    rows: Iterable[Mapping],
) -> tuple[list[list[Block]], np.ndarray]:
    def parse_block(row: Mapping) -> Block:
        counts = int(row["words"]), int(row["linked_words"])
        return Block("", *counts, Zone[row["zone"].upper()], int(row["heading"]))

    rows = sorted(
        rows, key=lambda row: (row["page"], int(row["position"]), parse_block(row))
    )
    pages = [
        list(map(parse_block, page))
        for _, page in groupby(rows, lambda row: row["page"])
    ]
    return pages, np.array([int(row["main"]) for row in rows], bool)


def _extract_main_texts(tree: DecisionTree, htmls: pa.Array) -> pa.Array:
    pages = [extract_text_blocks(html) for html in htmls.to_pylist()]
    is_main = iter(tree.predict(extract_block_features(pages)).tolist())
    texts = [
        " ".join([block.text for block in page if next(is_main)]) for page in pages
    ]
    return pa.array(texts, pa.string())
