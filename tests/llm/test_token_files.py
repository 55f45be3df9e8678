"""Tests for token files, using full-text tokenization as the reference."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from flowloom.llm import queries, token_files
from flowloom.llm.tokenizing import TextEncoder, encodes_words_independently
from flowloom.operators.sizing import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*"ab1é.,!×'\n\n\r\x1c\t\u00a0\u0085\u2003\u3000ü中😀"]
FRAGMENTS += [" ", " ", "  ", "'s", "<|endoftext|>"]


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Tokenizer.from_file(get_tokenizer_path()))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_full_encoding(encoder, tokenizer, texts):
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    ids_per_text = [text_ids.tolist() for text_ids in np.split(ids, end_offsets)[:-1]]
    assert ids_per_text == [get_token_ids(tokenizer, text) for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encodes_words_independently(tokenizer)
    assert_matches_full_encoding(encoder, tokenizer, texts)


def test_normalising_tokenizer_falls_back_to_full_text_encoding():
    normalising_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    assert not encodes_words_independently(normalising_tokenizer)
    assert_matches_full_encoding(
        TextEncoder(normalising_tokenizer),
        normalising_tokenizer,
        ["Some  Words", "", "x"],
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_contain_all_token_ids_in_key_order(
    spark, tokenizer, tmp_path, as_if_large, end_id, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text("long", 30_000),
        *(random_text(seed, 20) for seed in range(30)),
    ]
    rows = [(-3 * i, text) for i, text in enumerate(texts)]
    rows += [(None, "no key"), (5, "twice"), (5, "twice"), (5, "a tie")]
    docs_df = with_conflicting_columns(
        local_table(spark, rows, "doc_id long, text string"), "key", "start", "ids"
    )
    output_dir = f"{tmp_path}/with space"
    shards = sorted(
        token_files.write_token_files(
            docs_df, output_dir, get_tokenizer_path(), end_id
        ).collect()
    )

    stored_rows = (
        token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = [
        (doc_id, [*get_token_ids(tokenizer, text), end_id]) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([r.n_tokens for r in stored_rows])[:-1],
    ]

    assert len(shards) > 1 and {shard.id_type for shard in shards} == {id_type}
    shard_arrays = [
        np.memmap(f"{output_dir}/shards/{shard.name}.bin", id_type, "r")
        for shard in shards
    ]
    assert np.concatenate(shard_arrays).tolist() == [
        token for _, ids in actual for token in ids
    ]


def test_reader_ignores_output_of_failed_task_attempt(
    spark, tokenizer, tmp_path, monkeypatch
):
    class FailOnceEncoder(TextEncoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")
            return super().encode(texts)

    monkeypatch.setattr(token_files, "TextEncoder", FailOnceEncoder)
    token_files.write_token_files(
        make_documents(spark, ["a text"]), str(tmp_path), get_tokenizer_path(), 2
    )
    [row] = token_files.read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [
        *get_token_ids(tokenizer, "a text"),
        2,
    ]
    assert len(list(Path(tmp_path).glob("shards/*.bin"))) == 2


def test_empty_input_writes_no_shards(spark, tmp_path):
    output_dir = str(tmp_path)
    manifest_df = token_files.write_token_files(
        make_documents(spark, []), output_dir, get_tokenizer_path(), 2
    )
    assert (
        manifest_df.count()
        == token_files.read_token_files(spark, output_dir).count()
        == 0
    )


def test_job_matches_tokenizer_on_sample_data(spark, tokenizer, sample_dir):
    expected, start = [], 0
    for doc in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*get_token_ids(tokenizer, doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.encode_token_files(spark, sample_dir).collect()))
        == expected
    )
