"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from flowloom.llm.batches import iter_text_chunks

_BYTES_PER_CALL = 1 << 12
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 16 << 20
_PUNCTUATION = ",.;:!?"
_PLAIN_WORD = r"^ ?[^\pZ\pC]+$"

# UTF-8 byte classes. _WIDE marks lead bytes of multibyte characters that are never whitespace.
_UNSURE, _SPACE, _NEWLINE, _WIDE, _SIGN, _LETTER, _PAUSE = range(7)
_BYTE_CLASSES = np.full(256, _UNSURE, np.uint8)
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE, _NEWLINE
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _WIDE
_BYTE_CLASSES[0x21:0x7F] = [
    _LETTER if chr(byte).isalnum() else _SIGN for byte in range(0x21, 0x7F)
]
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _PAUSE


class TextEncoder:
    """Per-task tokenizer wrapper that disables truncation and padding and runs single-threaded.

    If the tokenizer encodes words independently, each word is encoded once and cached. This
    produces the same ids several times faster.
    """

    def __init__(self, tokenizer: Tokenizer, special_as_text: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated ids and end offsets for non-null texts, adding no special tokens."""
        if encodes_words_independently(self._tokenizer):
            words, text_ends = _pretokenize(texts)
            words = pc.dictionary_encode(words)
            encoded = self._ids_of(words.dictionary).take(words.indices)
        else:
            encoded = _encode_texts(self._tokenizer, texts)
            text_ends = np.arange(len(texts)) + 1
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[text_ends]

    def _ids_of(self, unique_words: pa.Array) -> pa.LargeListArray:
        indices = pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words, ids = self._words, self._ids
        for mask, encode in (
            (is_plain, _encode_words_batched),
            (~is_plain, _encode_texts),
        ):
            cache_misses = np.flatnonzero(mask & (indices < 0))
            indices[cache_misses] = len(words) + np.arange(len(cache_misses))
            words = pa.concat_arrays([words, unique_words.take(cache_misses)])
            ids = pa.concat_arrays(
                [ids, encode(self._tokenizer, unique_words.take(cache_misses))]
            )
        if words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids.take(indices)


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether a word with its leading space gets the same ids regardless of context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            set(token.content) & set(f" \n{_PUNCTUATION}") for token in added_tokens
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    ids, lengths = [np.empty(0, np.uint32)], [0]
    for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            chunk.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        lengths.extend(map(len, id_lists))
    return pa.LargeListArray.from_arrays(np.cumsum(lengths), np.concatenate(ids))


def _encode_words_batched(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Encode plain words in newline-delimited batches, then split the ids on the newline token."""
    batch_offsets = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(batch_offsets, words.cast(pa.string())), "\n"
    )
    terminated = pa.array([f"{batch}\n" for batch in ["", *joined.to_pylist()]])
    ids = _encode_texts(tokenizer, terminated).flatten().to_numpy()
    line_ends = np.flatnonzero(ids == ids[0])
    offsets = line_ends - np.arange(len(line_ends))
    return pa.LargeListArray.from_arrays(offsets, np.delete(ids, line_ends))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries; return the segments and each text's end index.

    Splits occur before an isolated space or newline, after such a newline, and before a word's
    trailing punctuation.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    classes = _BYTE_CLASSES[
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    ]

    prev2 = classes[:-3]
    prev = classes[1:-2]
    current = classes[2:-1]
    following = classes[3:]
    is_isolated = ((prev > _WIDE) | (prev2 == _WIDE)) & (following >= _WIDE)
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[3:-1] = is_line_end = is_isolated & (current == _NEWLINE)
    is_boundary[2:-2] |= is_line_end | is_isolated & (current == _SPACE)
    is_boundary[2:-2] |= (prev == _LETTER) & (current == _PAUSE)
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, offsets[1:])
