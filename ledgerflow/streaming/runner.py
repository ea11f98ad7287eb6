"""Starting streaming queries and driving them to the end of bounded input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, once: bool = False,
          interval: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint.

    ``once=True`` processes everything available and stops (a bounded run or a
    scheduled catch-up); otherwise the query keeps running, triggering every
    ``interval`` when one is given.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start(path) if path else w.start()


def run_to_end(query: StreamingQuery) -> dict | None:
    """Wait for an ``availableNow`` query to finish; return its last progress."""
    query.awaitTermination()
    return query.lastProgress


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A writer that hands each micro-batch to ``fn``."""
    return df.writeStream.foreachBatch(fn)
