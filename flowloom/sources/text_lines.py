"""Read and write text files as tables of ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, when

from flowloom.operators.sizing import local_lookup, local_table, materialize
from flowloom.sources.filesystem import Folder, locate_file

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

_LINE_END = "\r\n"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def read_text_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read text files with 1-based line numbers. ``paths`` maps each ``file_name`` to its path.

    Missing files are skipped. Large files are read in place as parallel blocks. An initial pass
    counts the lines in each block to compute the line number offsets used by later scans.
    """
    resolved = [(name, locate_file(spark, path)) for name, path in paths.items()]
    existing_files = [(name, uri) for name, uri in resolved if uri]
    if not existing_files:
        return local_table(spark, [], LINE_SCHEMA)
    # Pin the file splits: by default they depend on the core count, which changes as executors
    # are added or removed.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    escaped_uris = sorted(
        {re.sub(r"[][{}*?\\]", r"\\\g<0>", uri) for _, uri in existing_files}
    )
    lines = spark.read.text(escaped_uris).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "xxhash64(_metadata, spark_partition_id()) AS block",
        "monotonically_increasing_id() AS id",
        "value AS line_text",
    )

    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy("block", "file_path", "file_block_start")
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .withColumn("shift", running_count - col("last_id"))
        .withColumn("uri", expr("url_decode(replace(file_path, '+', '%2B'))"))
        .join(
            local_lookup(spark, existing_files, "file_name string, uri string"), "uri"
        )
        .select("block", "file_name", "shift")
    )
    return lines.join(
        materialize(block_offsets).for_join(), "block", "left"
    ).selectExpr(
        "coalesce(file_name, raise_error('A file changed while it was being read')) AS file_name",
        "id + shift AS line_no",
        "line_text",
    )


def write_numbered_parts(lines: DataFrame, root: str) -> None:
    """Write each CSV file as a new folder of part files, prepending the line number as a field.

    The line number records the order, so multiple tasks can write one file in parallel. A line
    that contains the line separator is percent-encoded and marked with a '%' before its number.
    """
    encoded = expr("'%' || line_no || ',' || url_encode(line_text)")
    plain = concat_ws(",", "line_no", "line_text")
    record = when(col("line_text").contains(_LINE_END), encoded).otherwise(plain)
    lines.select("file_name", record).write.partitionBy("file_name").text(
        root, lineSep=_LINE_END
    )


def read_numbered_parts(
    spark: SparkSession, root: str, file_names: Collection[str]
) -> DataFrame:
    """Read lines written by :func:`write_numbered_parts`, scanning only the requested files."""
    folders = Folder(spark, root).partitions("file_name")
    paths = [folders[name] for name in sorted(set(file_names) & set(folders))]
    if not paths:
        return local_table(spark, [], LINE_SCHEMA)
    reader = spark.read.schema("value string, file_name string").option(
        "basePath", root
    )
    text_expr = "substr(value, instr(value, ',') + 1)"
    return reader.text(paths, lineSep=_LINE_END).selectExpr(
        "coalesce(file_name, '') AS file_name",
        "bigint(replace(substring_index(value, ',', 1), '%')) AS line_no",
        f"IF(startswith(value, '%'), url_decode({text_expr}), {text_expr}) AS line_text",
    )
