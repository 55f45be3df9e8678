"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Slot ``i`` is assigned to the
source whose range of the unit interval contains the fractional part of ``i`` times the golden
ratio. These points are evenly distributed, so in any contiguous range of slots each source is
within a few blocks of its target share. A source's n-th slot holds the n-th block of its
documents, which are reshuffled every epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from flowloom.functions.hashing import keyed_hash
from flowloom.functions.values import unique_column_name
from flowloom.llm.columns import content_key, quoted_col, text_or_empty, word_count
from flowloom.llm.staging import stage_table, stage_lookup
from flowloom.operators.ordering import add_running_totals
from flowloom.operators.sizing import collect_bounded, local_lookup

Source = str | None
Weights = Mapping[Source, float]

_INVERSE_GOLDEN_RATIO = (Decimal(5).sqrt() - 1) / 2
_SLOTS_PER_CYCLE = 1 << 20
_SLOTS_PER_TASK = 1 << 20
_PLAN_SCHEMA = "name string, source_no int, source_size long, target double"


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for ``docs``, whose rows are identified by the ``document`` expression.

    ``sizes`` holds each row's ``document``, ``key``, ``source`` and ``size``, plus its source's
    ``source_size`` and ``target``. Each row of ``schedule`` places ``words`` words of a document,
    starting at ``first_word``, into a ``slot`` at ``slot_offset``.
    """

    docs: DataFrame
    document: Column
    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the words sampled from each row, including repeats."""
        usage_df = self.sizes.join(self._taken().drop("size"), "document", "left")
        return usage_df.drop("document", "source_no").fillna({"taken": 0})

    def documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled, rounded to the nearest integer."""
        join_key, repeat_col = (
            unique_column_name(self.docs, name) for name in ("document", "times")
        )
        repeat_counts = self._taken().select(
            col("document").alias(join_key),
            expr("int(round(taken / size))").alias(repeat_col),
        )
        sampled = stage_lookup(
            repeat_counts.filter(col(repeat_col) > 0), "chosen"
        ).for_join()
        return (
            self.docs.withColumn(join_key, self.document)
            .join(sampled, join_key)
            .withColumn(repeat_col, explode(sequence(lit(1), repeat_col)))
            .drop(join_key, repeat_col)
        )

    def _taken(self) -> DataFrame:
        by_document = self.schedule.groupBy("document", "size", "copies")
        return by_document.agg(expr("sum(words) DIV copies AS taken")).drop("copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 128,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 42,
) -> MixPlan:
    """Plan a weighted mix of sources with ``total_words`` words (default: the corpus size).

    ``weights`` may be a callable, which receives the source names in code point order. Null is
    treated as a regular source and sorts last. Sources without a weight are excluded, and no source
    is read more than ``max_epochs`` times; see :func:`allocate_by_weight`.

    Null and blank texts have size 0 and are never sampled. Long texts span multiple blocks. Rows
    with the same key, source and text (null-safe) are all counted; they are scheduled consecutively
    and split the sampled words evenly. The result is deterministic given the seed and these three
    columns. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    content = text_or_empty(text)
    document_key = content_key(quoted_col(key), quoted_col(source), content)
    sizes = docs.select(
        document_key,
        quoted_col(key),
        quoted_col(source).cast("string"),
        word_count(content),
    )
    sizes = stage_table(sizes.toDF("document", "key", "source", "size"), "sizes")

    source_sizes = dict(collect_bounded(sizes.groupBy("source").sum("size"), "sources"))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    word_budget = sum(source_sizes.values()) if total_words is None else total_words
    weights = weights(names) if callable(weights) else weights
    targets = allocate_by_weight(word_budget, source_sizes, weights, max_epochs)
    plan_rows = [
        (name, source_no, source_sizes[name], targets[name])
        for source_no, name in enumerate(names)
    ]
    sources = local_lookup(spark, plan_rows, _PLAN_SCHEMA)
    sizes = sizes.join(sources, col("source").eqNullSafe(col("name"))).drop("name")

    slots = stage_table(
        assign_source_slots(spark, [targets[name] for name in names], block_words),
        "slots",
    )
    demand = slots.groupBy("source_no").agg((count("*") * block_words).alias("demand"))
    sizes_with_demand = sizes.join(
        stage_lookup(demand, "demand").for_join(), "source_no"
    )
    blocks = _build_shuffled_blocks(sizes_with_demand, max_epochs, block_words, seed)
    schedule = blocks.join(slots, ["source_no", "block"]).drop("source_no", "block")
    return MixPlan(docs, document_key, sizes, schedule)


def allocate_by_weight(
    total: int, sizes: Mapping[Source, int], weights: Weights, max_epochs: int
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed, so the targets sum to less than ``total`` only if every weighted
    source is capped.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    exact_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for name in sorted(
        exact_weights, key=lambda name: sizes[name] / exact_weights[name]
    ):
        allocation = min(
            remaining_words * exact_weights[name] / remaining_weight,
            max_epochs * sizes[name],
        )
        targets[name] = float(allocation)
        remaining_words -= allocation
        remaining_weight -= exact_weights[name]
    return targets


def assign_source_slots(
    spark: SparkSession, targets: Sequence[float], block_words: int
) -> DataFrame:
    """Return each ``slot`` with its ``source_no`` and ``block``, its index within that source."""
    num_slots = round(sum(targets) / block_words)
    bounds = np.cumsum(targets)

    @arrow_udf("int")
    def find_source_index(points: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds / bounds[-1], points, "right"), pa.int32()
        )

    # Multiply full cycles and the remainder separately to preserve precision in long mixes.
    cycle_step = float(_INVERSE_GOLDEN_RATIO * _SLOTS_PER_CYCLE % 1)
    slot_step = float(_INVERSE_GOLDEN_RATIO)
    slot = col("slot")
    point = (
        floor(slot / _SLOTS_PER_CYCLE) * cycle_step
        + slot % _SLOTS_PER_CYCLE * slot_step
        + 0.5
    ) % 1
    slots = spark.range(num_slots, numPartitions=num_slots // _SLOTS_PER_TASK + 1).toDF(
        "slot"
    )
    slots = slots.withColumns({"source_no": find_source_index(point), "slots": lit(1)})
    ranked = add_running_totals(slots, ["source_no"], "slot", ["slots"])
    return ranked.selectExpr("slot", "source_no", "slots_so_far - 1 AS block")


def _build_shuffled_blocks(
    sizes: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle and concatenate each source's documents per required epoch, then split into blocks."""
    num_epochs = least(ceil(col("demand") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    shuffled = (
        sizes.filter("size > 0")
        .groupBy(
            "document", "key", "source", "source_no", "size", "source_size", "demand"
        )
        .agg(count("*").alias("copies"))
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn("draw", keyed_hash(seed, "mix", "epoch", "document"))
        .withColumn("place", struct("epoch", "draw", "document"))
        .withColumn("length", col("size") * col("copies"))
        .drop("draw", "document", "source_size")
    )
    doc_end = col("length_so_far")
    doc_start = doc_end - col("length")
    block_start = col("block") * block_words
    segment_start = greatest(doc_start, block_start)
    block_indices = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    return (
        add_running_totals(shuffled, ["source_no"], "place", ["length"])
        .filter(doc_start < col("demand"))
        .withColumn("block", explode(block_indices))
        .select(
            *[
                "place.document",
                "key",
                "source",
                "size",
                "copies",
                "epoch",
                "source_no",
                "block",
            ],
            (segment_start - block_start).alias("slot_offset"),
            (segment_start - doc_start).alias("first_word"),
            (least(doc_end, block_start + block_words) - segment_start).alias("words"),
        )
    )
