"""Load day files with strict validation and quarantine invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from flowloom.operators.csv_records import validate_lines
from flowloom.operators.sizing import collect_bounded
from flowloom.schema import FLOW_COLUMNS, CsvColumn

logger = logging.getLogger(__name__)

_REJECTION_COLUMNS = ("reason", "bad_column", "line_text")


@dataclass(frozen=True)
class StrictLoadResult:
    """Typed records, quarantined lines and ``(accepted, rejected)`` counts per file."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, tuple[int, int]]


def load_with_quarantine(
    lines: DataFrame, path: str, columns: Sequence[CsvColumn] = FLOW_COLUMNS
) -> StrictLoadResult:
    """Split lines into the new tables ``<path>/verdict=accepted`` and ``<path>/verdict=rejected``.

    Both are written by one job, so each line is parsed once and ends up in exactly one of them.
    """
    validated_df = validate_lines(lines, columns).withColumns(
        {
            "verdict": expr("IF(reason IS NULL, 'accepted', 'rejected')"),
            "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
        }
    )
    validated_df.write.partitionBy("verdict").parquet(path)
    stored_df = lines.sparkSession.read.schema(validated_df.schema).parquet(path)

    is_accepted = col("verdict") == "accepted"
    counts_df = stored_df.groupBy("file_name").agg(
        count_if(is_accepted), count_if(~is_accepted)
    )
    counts = {
        name: (accepted, rejected)
        for name, accepted, rejected in sorted(collect_bounded(counts_df, "files"))
    }
    for name, (accepted, rejected) in counts.items():
        logger.info("%s: %d lines accepted, %d rejected", name, accepted, rejected)
    return StrictLoadResult(
        accepted=stored_df.filter(is_accepted).drop("verdict", *_REJECTION_COLUMNS),
        rejected=stored_df.filter(~is_accepted).select(
            "file_name", "line_no", *_REJECTION_COLUMNS
        ),
        counts=counts,
    )
