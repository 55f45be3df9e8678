"""Reader for IP address feeds downloaded as text files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, explode, is_valid_utf8, split, when

from flowloom.operators.feeds import HTTP_OK, Feeds
from flowloom.operators.sizing import local_table
from flowloom.sources.filesystem import locate_file
from flowloom.sources.tables import TABLE_SCHEMAS
from flowloom.sources.text_lines import read_text_files

# Line terminators recognized in feeds besides CR and LF. They also terminate comments.
_OTHER_LINE_ENDS = r"[\x0b\x0c\x1c-\x1e\x85\u2028\u2029]"


class FeedFile(NamedTuple):
    """A 'malicious' or 'benign' feed file, used only if explicitly enabled."""

    name: str
    kind: str
    path: str
    enabled: bool = False


def read_feed_files(
    spark: SparkSession,
    feeds: Sequence[FeedFile],
    static_addresses: Mapping[str, Iterable[str]] | None = None,
) -> Feeds:
    """Read each enabled feed's file as a single fetch, treating a missing file as a failed fetch.

    ``static_addresses`` maps each kind to manually configured addresses.
    """
    now = datetime.now()
    enabled = {fetch_id: feed for fetch_id, feed in enumerate(feeds) if feed.enabled}
    fetches = [
        (fetch_id, feed.name, now, HTTP_OK if locate_file(spark, feed.path) else None)
        for fetch_id, feed in enabled.items()
    ]
    lines = read_text_files(
        spark, {str(fetch_id): feed.path for fetch_id, feed in enabled.items()}
    )
    # Splitting would replace invalid UTF-8 bytes, which must be preserved so the feed is rejected.
    segments = when(is_valid_utf8("line_text"), split("line_text", _OTHER_LINE_ENDS))
    split_lines = lines.withColumn(
        "piece", explode(segments.otherwise(array("line_text")))
    )
    static_rows = [
        (kind, ip) for kind, ips in (static_addresses or {}).items() for ip in ips
    ]
    return Feeds(
        registry=local_table(spark, feeds, TABLE_SCHEMAS["feed_registry"]),
        fetches=local_table(spark, fetches, TABLE_SCHEMAS["feed_fetches"]),
        lines=split_lines.selectExpr(
            "bigint(file_name) AS fetch_id", "line_no", "binary(piece) AS raw_line"
        ),
        static_addresses=local_table(
            spark, static_rows, TABLE_SCHEMAS["static_addresses"]
        ),
    )
