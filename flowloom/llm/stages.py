"""Predefined pipeline stages from raw documents to token files, and a runner that chains them.

A stage takes a Spark session, the previous stage's output and the data directory. Every stage
processes texts without truncation and returns no rows for empty input. All but the last leave the
rows they return unchanged, preserving any extra columns regardless of their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from flowloom.llm.batches import limit_arrow_batch_size
from flowloom.llm.decontamination import drop_contaminated
from flowloom.llm.language import fit_language_model, filter_by_language
from flowloom.llm.mixing import Source, Weights, mix_sources
from flowloom.llm.simhash import drop_near_duplicates
from flowloom.llm.staging import stage_table
from flowloom.llm.tables import read_text_table
from flowloom.llm.token_files import read_token_files, write_token_files
from flowloom.session import get_output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run named stages on the documents in ``data_dir``, staging each result as Parquet."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = stage_table(stage(spark, docs, data_dir), name)
    return docs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts in unknown languages.

    Null texts and texts without letters are dropped; a null ``lang`` alone does not drop a row. The
    filter depends only on the text, so duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash at Hamming radius 2, keeping the smallest ``doc_id`` in each group.

    Null IDs sort last, duplicate rows collapse to one, and null and blank texts form one group.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``data_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_text_table(spark, data_dir, "benchmark"))


def resample_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that sources match :func:`stepped_weights`.

    Null and blank texts are dropped, the null source sorts last, and duplicate rows are all
    counted. Upsampled documents keep their ``doc_id``.
    """
    return mix_sources(docs, stepped_weights).documents()


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back to return each document's offset and checksum.

    Every row is written as a document, including duplicates. Null text is treated as empty and a
    null ``doc_id`` sorts first. Files are written to ``<output_dir>/tokens``, or to the shared
    directory by default. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    limit_arrow_batch_size(spark)
    output_path = get_output_folder(spark, output_dir, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, output_path, tokenizer_path, EOS_TOKEN_ID)
    tokenized_docs = read_token_files(spark, output_path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def stepped_weights(sources: Sequence[Source]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in the order given."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}
