"""Read and write token ids as flat binary files that a training job can memory-map.

A token folder contains one shard per range of document keys, plus a manifest:

``shards/<name>.bin``
    The concatenated token ids of the shard's documents, as little-endian unsigned integers.
``shards/<name>.idx``
    Little-endian unsigned 64-bit offsets into those ids: one per document, then the total.
``shards/<name>.keys``
    The document keys, as an Arrow stream.
``manifest/``
    Parquet, one row per shard: its ``shard`` number, ``name``, ``id_type``, ``documents`` and
    ``tokens``, and their prefix sums ``document_base`` and ``token_base``.

Every task attempt writes under a unique name. The manifest is committed last and lists only
successful attempts, so readers never see partial output from lost executors or speculative tasks,
and an interrupted job can be rerun on the same folder.
"""

from __future__ import annotations

import re
import uuid
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from flowloom.llm.batches import Batches, iter_chunk_bounds, iter_text_chunks
from flowloom.llm.columns import quoted_col, text_or_empty
from flowloom.llm.tokenizing import TextEncoder
from flowloom.sources.filesystem import Folder

_TEXT_BYTES_PER_STEP = 5 << 20
_IDS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = "shard int, name string, id_type string, documents long, tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write ids in key order and return the manifest.

    ``folder`` must be shared by all executors, as a mount or a URI that PyArrow supports, and must
    not already contain a manifest. Ids use 16 bits if they all fit, otherwise 32. With
    ``special_as_text``, special token strings in the input are encoded as ordinary text.

    Keys are integers, and nulls sort first. Every row is a document: rows with duplicate keys are
    ordered by a hash of their text. A null or empty text produces only the end id. Other columns
    are not read, and an empty table produces a manifest with no shards.
    """
    root = Folder(docs.sparkSession, folder)
    if root.exists("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    max_id = max(end_id, *tokenizer.get_vocab().values())
    # Broadcast so each worker loads the tokenizer once. A per-task copy would leak its word cache.
    write_shard = partial(
        _write_shard,
        folder=folder,
        tokenizer=docs.sparkSession.sparkContext.broadcast(tokenizer),
        special_as_text=special_as_text,
        end_id=end_id,
        id_type="<u2" if max_id < 1 << 16 else "<u4",
    )
    # This unpartitioned window holds only one row per shard, regardless of the document count.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        f"{unit}_base": coalesce(F.sum(f"{unit}s").over(preceding_shards), lit(0))
        for unit in ("document", "token")
    }
    df = docs.select(quoted_col(key).cast("long"), make_valid_utf8(text_or_empty(text)))
    # The last sort key only serves to split a large run of duplicate rows across range partitions.
    df = df.toDF("key", "text").withColumn("origin", spark_partition_id())
    ordered = df.orderBy("key", xxhash64("text"), "origin")
    staging_dir = f"draft-{uuid.uuid4().hex}"
    ordered.mapInArrow(write_shard, _SHARD_SCHEMA).withColumns(
        base_offsets
    ).write.parquet(f"{folder}/{staging_dir}")
    root.move(staging_dir, "manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder's manifest, with one row per shard."""
    schema = f"{_SHARD_SCHEMA}, document_base long, token_base long"
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, key: str = "doc_id"
) -> DataFrame:
    """Read each document's key, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the width on disk.
    """
    manifest = read_manifest(spark, folder)
    schema = StructType.fromDDL("key long, start long, n_tokens long, ids binary")
    shards = manifest.repartition(max(manifest.count(), 1))
    documents = shards.mapInArrow(partial(_read_shards, folder=folder), schema)
    return documents.withColumnRenamed("key", key)


def open_shard(
    folder: str, name: str, id_type: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a shard's keys, offsets and ids. Files on a mounted filesystem are memory-mapped."""
    fs, root = _resolve_filesystem(folder)

    def read_shard_file(suffix: str) -> pa.Buffer:
        with fs.open_input_file(f"{root}/shards/{name}.{suffix}") as file:
            return file.read_buffer()

    keys = (
        pa.ipc.open_stream(read_shard_file("keys")).read_all()["key"].combine_chunks()
    )
    return (
        keys,
        np.frombuffer(read_shard_file("idx"), "<u8"),
        np.frombuffer(read_shard_file("bin"), id_type),
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if urlsplit(folder).scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", folder)
    return FileSystem.from_uri(folder)


def _write_shard(
    batches: Batches,
    folder: str,
    tokenizer: Broadcast,
    special_as_text: bool,
    end_id: int,
    id_type: str,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = TextEncoder(tokenizer.value, special_as_text)
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(f"{root}/shards")
    num_documents = num_tokens = 0
    with (
        fs.open_output_stream(f"{root}/shards/{name}.bin") as id_file,
        fs.open_output_stream(f"{root}/shards/{name}.idx") as offset_file,
        fs.open_output_stream(f"{root}/shards/{name}.keys") as key_file,
        pa.ipc.new_stream(key_file, first_batch.select(["key"]).schema) as key_writer,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            key_writer.write_batch(batch.select(["key"]))
            num_documents += len(batch)
            for chunk in iter_text_chunks(batch["text"], _TEXT_BYTES_PER_STEP):
                ids, ends = encoder.encode(chunk)
                id_file.write(np.insert(ids.astype(id_type), ends, end_id))
                offset_file.write(
                    (num_tokens + ends + np.arange(1, len(ends) + 1)).astype("<u8")
                )
                num_tokens += len(ids) + len(ends)
    del encoder
    pa.default_memory_pool().release_unused()
    counts = {"documents": [num_documents], "tokens": [num_tokens]}
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [name],
            "id_type": [id_type],
            **counts,
        }
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        keys, offsets, ids = open_shard(folder, shard["name"], shard["id_type"])
        if (len(offsets) - 1, len(ids)) != (shard["documents"], shard["tokens"]):
            raise OSError(
                f"Shard {shard['name']} in {folder} does not match the manifest"
            )
        offsets = offsets.astype(np.int64)
        lengths = np.diff(offsets)
        for start, end in iter_chunk_bounds(lengths, _IDS_PER_BATCH):
            data = pa.py_buffer(ids[offsets[start] : offsets[end]].astype("<u4"))
            byte_offsets = pa.py_buffer(
                (4 * (offsets[start : end + 1] - offsets[start])).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "key": keys[start:end],
                    "start": shard["token_base"] + offsets[start:end],
                    "n_tokens": lengths[start:end],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), end - start, [None, byte_offsets, data]
                    ),
                }
            )
