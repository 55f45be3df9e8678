"""Schemas and reader for the text tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`TEXT_TABLES`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(TEXT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
