"""Predefined jobs that each apply one text operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from flowloom.llm.columns import text_or_empty
from flowloom.llm.decontamination import find_benchmark_items
from flowloom.llm.html_text import extract_main_text
from flowloom.llm.language import fit_language_model, identify_language
from flowloom.llm.line_rules import STATISTICS, apply_quality_rules
from flowloom.llm.mixing import mix_sources
from flowloom.llm.quality import fit_quality_model, score_quality
from flowloom.llm.repeats import remove_repeats
from flowloom.llm.simhash import group_near_duplicates
from flowloom.llm.stages import stepped_weights, write_tokens
from flowloom.llm.tables import read_text_table

FOLDS = 5
MIN_QUALITY = 0.3


def held_out() -> Column:
    """Flag documents in the holdout fold, the 20% excluded from model training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0).alias(
        "held_out"
    )


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with source weights of 1, 2 and 3."""
    usage = mix_sources(
        read_text_table(spark, data_dir, "documents"), stepped_weights
    ).usage()
    return usage.selectExpr(
        "key AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes repetition and boilerplate rules."""
    rule_results = apply_quality_rules(read_text_table(spark, data_dir, "documents"))
    return rule_results.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout fold."""
    docs = read_text_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), "lang_pred", col("lang_score").alias("score")
    )


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a model trained without the holdout labels."""
    docs = read_text_table(spark, data_dir, "documents")
    train_labels = read_text_table(spark, data_dir, "labels").filter(~held_out())
    return (
        score_quality(docs, fit_quality_model(docs, train_labels))
        .select("doc_id", held_out(), col("quality_score").alias("score"))
        .withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and matched benchmark items as JSON."""
    docs = read_text_table(spark, data_dir, "documents")
    matches = find_benchmark_items(docs, read_text_table(spark, data_dir, "benchmark"))
    return matches.selectExpr(
        "doc_id",
        "size(benchmark_items) > 0 AS contaminated",
        "bigint(size(benchmark_items)) AS n_items",
        "to_json(benchmark_items) AS items",
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more and summarize the result per document."""
    deduplicated = remove_repeats(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_bytes = octet_length(text_or_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def encode_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    return write_tokens(
        spark, read_text_table(spark, data_dir, "documents"), data_dir, output_dir
    )


def group_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate group."""
    groups = group_near_duplicates(read_text_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
