"""Shared utilities for streaming jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logstencil.runtime.scratch import scratch_scope


class StreamJob(NamedTuple):
    """A configured stream writer and a function that reads its current output.

    Use :meth:`start` to run continuously, or :meth:`catch_up` from a scheduler. Both call
    ``prepare`` first.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    prepare: Callable[[], None] = lambda: None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="1 minute"``."""
        self.prepare()
        return self.writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def for_each_batch(
    stream_df: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""

    def handle_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        handle_in_scratch_scope
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint")
