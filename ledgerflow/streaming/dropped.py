"""Counting the rows that a watermark drops, batch by batch, while streams run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from ledgerflow.sinks.tables import read_batches, write_batch

DROPPED_DDL = "query_id string, watermark timestamp, input_rows long, dropped_rows long, batch_id long"


class DroppedRows(StreamingQueryListener):
    """Stores, for each batch of the session's streams that lost late rows, how many they were.

    Add it with ``spark.streams.addListener``. Each query has its own folder
    below ``table``; a replayed batch replaces its earlier count. Rows are
    counted as they reach the windows, after copies of one split are combined.
    """

    def __init__(self, session: SparkSession, table: str):
        self.session, self.table = session, table

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if dropped:
            row = self.session.createDataFrame(
                [(str(progress.id), progress.eventTime.get("watermark"), progress.numInputRows, dropped)],
                "query_id string, watermark string, input_rows long, dropped_rows long")
            write_batch(row.selectExpr("query_id", "to_timestamp(watermark) watermark", "input_rows", "dropped_rows").coalesce(1),
                        f"{self.table}/{progress.id}", progress.batchId)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read_dropped(spark: SparkSession, table: str, query_id: str) -> DataFrame:
    """The stored counts of one query, one row per batch that lost rows."""
    return read_batches(spark, f"{table}/{query_id}", DROPPED_DDL)
