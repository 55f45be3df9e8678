"""Checkpointed streaming sinks that restart without losing or duplicating rows."""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowloom.sources.filesystem import Folder

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = threading.Lock()


@contextlib.contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-query option for this setting; a query copies the session config at startup.
    """
    with _STREAM_START_LOCK, contextlib.ExitStack() as stack:
        if count is not None:
            stack.callback(
                spark.conf.set,
                _SHUFFLE_PARTITIONS_KEY,
                spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
            )
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
        yield


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reusing it resumes the query.
        interval: Trigger interval, such as '1 minute'. If None, the query processes all available
            data and then stops, which suits a scheduled job.
        state_partitions: Number of state store partitions for an aggregation, fixed at the first
            start. The default, the session's shuffle partition count, is often far too high, because
            Spark cannot coalesce them in a stream and each writes files in every micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def append(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch`` with an idempotency key that is stable on replay."""
        checkpoint_dir = Folder(stream_df.sparkSession, self.checkpoint)

        def write_with_batch_key(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                batch_df, f"{checkpoint_dir.read_json('metadata')['id']}/{batch_id}"
            )

        return self._start(stream_df, "append", write_with_batch_key)

    def publish(
        self, aggregate_df: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass the complete, updated aggregate to ``write_batch`` after each micro-batch."""
        return self._start(
            aggregate_df, "complete", lambda batch_df, _: write_batch(batch_df)
        )

    def _start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with _override_shuffle_partitions(
            stream_df.sparkSession, self.state_partitions
        ):
            return writer.start(checkpointLocation=self.checkpoint)
