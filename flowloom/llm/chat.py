"""Format conversations as training text with a loss mask, and parse that text back."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.llm.batches import CHUNK_BYTES, Batches
from flowloom.llm.chat_template import ChatTemplate, Turn
from flowloom.llm.columns import quoted_col, text_or_empty

_FORMATTED_FIELDS = "section long, part int, formatted string, loss_spans array<struct<start: int, stop: int>>"
_DIGEST_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_MARKER_CHARS = 16
_DIGESTS_PER_BATCH = 10_000


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = 10_000,
    part_chars: int = 8_000_000,
) -> DataFrame:
    """Render each conversation as ``formatted``, validated by a round trip through the parser.

    Returns ``conv_id``, ``section``, ``part``, ``formatted`` and ``loss_spans``, which holds the
    ``start`` and ``stop`` code point offsets of each text from ``trained_roles``. A typical
    conversation produces one row. Very large ones are split to bound task memory: each range of
    ``section_turns`` turn numbers forms a section that can run in a separate task, and each section
    is split at turn boundaries into parts of about ``part_chars`` characters.

    Null roles and texts become empty strings, and any role is allowed. Turns are sorted by the
    integer ``order_col``, with ties broken by role and then text. Turns with a null order go last
    in the first section. Rows are not deduplicated, and rows with a null key form one conversation.
    Other columns are not read, and empty input produces no rows.
    """
    normalized_df = turns.select(
        quoted_col(key_col).alias("conv_id"),
        quoted_col(order_col).cast("long").alias("order"),
        make_valid_utf8(text_or_empty(role_col)).alias("role"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    ).withColumn("section", expr(f"coalesce(`order` DIV {int(section_turns)}, 0)"))
    schema = _build_keyed_schema(normalized_df, _FORMATTED_FIELDS)
    render = partial(
        _render_sections,
        template=template,
        trained=frozenset(trained_roles),
        part_chars=part_chars,
        schema=to_arrow_schema(schema),
    )
    return (
        normalized_df.repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("order"), "role", "text"
        )
        .select("conv_id", "section", "role", "text")
        .mapInArrow(render, schema)
    )


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_chats` and return one row of checksums per conversation.

    ``turns_sha256`` covers each parsed turn as role, newline, text, newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Parts are read one at a time.
    """
    schema = _build_keyed_schema(formatted_df, _DIGEST_FIELDS)
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .select("conv_id", "formatted", "loss_spans")
        .mapInArrow(
            partial(
                _compute_digests, template=template, schema=to_arrow_schema(schema)
            ),
            schema,
        )
    )


def _build_keyed_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(fields_ddl)])


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema)


def _batch_by_size[Item](
    sized_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``limit``."""
    items, total = [], 0
    for item, size in sized_items:
        items.append(item)
        total += size
        if total >= limit:
            yield items
            items, total = [], 0
    if items:
        yield items


def _render_sections(
    batches: Batches,
    template: ChatTemplate,
    trained: Collection[str],
    part_chars: int,
    schema: pa.Schema,
) -> Batches:
    def render_parts() -> Iterator[tuple[tuple, int]]:
        for section_key, rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            sized_turns = (
                (Turn(*row[2:]), len(row[3]) + _MARKER_CHARS) for row in rows
            )
            for part, turns in enumerate(_batch_by_size(sized_turns, part_chars)):
                chat, parsed_turns = template.render(turns)
                spans = [
                    (parsed.start, parsed.stop)
                    for parsed in parsed_turns
                    if parsed.turn.role in trained
                ]
                yield (*section_key, part, chat, spans), len(chat)

    return (
        _to_record_batch(rows, schema)
        for rows in _batch_by_size(render_parts(), CHUNK_BYTES)
    )


def _compute_digests(
    batches: Batches, template: ChatTemplate, schema: pa.Schema
) -> Batches:
    def compute_digest(parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        turn_count = loss_chars = chat_chars = 0
        for _, chat, spans in parts:
            chat_chars += len(chat)
            for (role, text), *_ in template.parse(chat):
                turns_hash.update(f"{role}\n{text}\n".encode())
                turn_count += 1
            for span in spans:
                text = template.unescape(chat[span["start"] : span["stop"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            turn_count,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            chat_chars,
        )

    digests = (
        (key, *compute_digest(parts))
        for key, parts in groupby(_iter_rows(batches), itemgetter(0))
    )
    return (
        _to_record_batch(rows, schema) for rows in batched(digests, _DIGESTS_PER_BATCH)
    )
