"""Quality rules for within-document repetition and per-host boilerplate lines.

Uses only built-in Spark functions, so no Python code runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from flowloom.functions.values import unique_column_name
from flowloom.llm.columns import (
    WORD_PATTERN,
    content_key,
    let,
    quoted_col,
    text_or_empty,
)
from flowloom.llm.staging import stage_table, stage_lookup
from flowloom.operators.sizing import look_up

SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate removal.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. A line is boilerplate if it occurs
    in more than ``max_line_documents`` and more than ``max_line_share`` of its host's documents.
    A document is also rejected if boilerplate exceeds ``max_removed_share`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.01
    max_removed_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Evaluate the quality rules for each row and strip its host's boilerplate lines.

    Adds the fields of :func:`text_statistics`, ``base_failed``, ``n_removed_lines``,
    ``n_removed_words``, ``clean_text`` and ``kept``, which is true unless the document fails the
    base rules or has too much boilerplate. Existing columns with these names are overwritten and
    all others are preserved.

    Null text is treated as empty, and null hosts form their own group. Rows with the same key, host
    and text (using null-safe equality) count as one document and get the same result. Values
    exactly at a threshold pass. Texts are never truncated. Empty input produces an empty result.
    """
    text = text_or_empty(text_col)
    doc_key = content_key(quoted_col(key_col), quoted_col(host_col), text)
    lines_df = docs.select(
        doc_key.alias("document"),
        content_key(quoted_col(host_col)).alias("host"),
        text.alias("text"),
    ).transform(_hash_lines)
    boilerplate_lookup = stage_lookup(
        _find_boilerplate(stage_table(lines_df, "lines"), rules), "boilerplate"
    )

    join_key, stats_col, removed_col = (
        unique_column_name(docs, name) for name in ("document", "counted", "removed")
    )
    stats = col(stats_col)
    removed = col(removed_col)
    removed_words = coalesce(removed["words"], lit(0))
    base_failed = (stats["n_words"] < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
    )
    output_columns = {
        **{name: stats[name] for name in STATISTICS},
        "base_failed": base_failed,
        "n_removed_lines": coalesce(array_size(removed["lines"]), lit(0)).cast("long"),
        "n_removed_words": removed_words,
        "clean_text": when(removed.isNull(), text).otherwise(
            _remove_lines(text, removed["lines"])
        ),
        "kept": ~base_failed
        & (removed_words <= rules.max_removed_share * stats["n_words"]),
    }
    return (
        docs.withColumns({join_key: doc_key, stats_col: text_statistics(text)})
        .join(
            boilerplate_lookup.for_join().toDF(join_key, removed_col), join_key, "left"
        )
        .withColumns(output_columns)
        .drop(join_key, stats_col, removed_col)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of statistics for non-null text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (total code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a trigram that occurs more than once).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            when(size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return struct(
            *[n.cast("long").alias(name) for n, name in zip(counts, STATISTICS)]
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into a long (hash in the high bits, position in the low bits), and these
    are sorted to find candidate duplicates. Only the candidates are then sorted by their text, so
    hash collisions do not affect the result.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_trigram(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _find_duplicates_by_key(
        packed_trigrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    positions = transform(
        duplicates, lambda trigram: sequence(trigram["at"], trigram["at"] + 2)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate key. Sorting ``values`` must make equal keys adjacent."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key(get(sorted_values, i + offset)) == key(value) for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Explode into non-blank lines and hash each after normalising case, whitespace and numbers."""
    normalised_line = trim(regexp_replace(lower("line"), _IRREGULAR_SPACE, " "))
    num_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    return (
        docs.select(
            "document", "host", posexplode(split("text", "\n")).alias("at", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumn("line", regexp_replace(normalised_line, "[0-9]+", "0"))
        .withColumns({"words": num_spaces + 1, "line": xxhash64("line")})
    )


def _find_boilerplate(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line indices (``lines``) and word count (``words``) per affected document."""
    doc_count = count_distinct("document")
    host_counts = lines_df.groupBy("host").agg(doc_count.alias("of_host"))
    host_counts = stage_lookup(
        host_counts.filter(col("of_host") > rules.max_line_documents), "hosts"
    )
    line_counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("with_line"))
    line_counts_df = line_counts_df.filter(col("with_line") > rules.max_line_documents)
    boilerplate_df = (
        look_up(line_counts_df, host_counts, ["host"], "inner")
        .filter(col("with_line") > rules.max_line_share * col("of_host"))
        .select("host", "line")
    )
    return (
        look_up(
            lines_df,
            stage_lookup(boilerplate_df, "frequent-lines"),
            ["host", "line"],
            "left_semi",
        )
        .select("document", "at", "words")
        .distinct()
        .groupBy("document")
        .agg(struct(collect_list("at").alias("lines"), F.sum("words").alias("words")))
        .toDF("document", "removed")
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
