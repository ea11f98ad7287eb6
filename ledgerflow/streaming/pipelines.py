"""Starting the long-lived jobs with their sinks, one query each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import changes as ch
from ledgerflow.sinks.tables import write_batch
from ledgerflow.streaming import dedup, ingest, windows
from ledgerflow.streaming.runner import foreach_batch, start

ENTITIES = ("products", "orders", "order_items")
HOURLY_KEYS = {"order": ["order_id"], "shop": [], "product": ["product_id"]}


def start_cdc_ingest(stream: DataFrame, root: str, once: bool = False) -> list[StreamingQuery]:
    """Three topics to three typed tables, each with its dead letters and checkpoint."""
    return [ingest.start_ingest(stream, e, f"{root}/{e}", f"{root}/dead_letters/{e}",
                                f"{root}/_checkpoints/{e}", once=once) for e in ENTITIES]


def item_records(stream: DataFrame) -> DataFrame:
    """Every decoded record of the item topic."""
    return ch.decode(ch.topic_records(stream, "order_items"), "order_items")


def start_first_arrivals(stream: DataFrame, table: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append the first arrival of each item id to ``table``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    kept = dedup.first_arrivals(dedup.candidates(item_records(stream)))
    return start(foreach_batch(kept, each).outputMode("update"), checkpoint, once=once)


def start_dedup_ingest(stream: DataFrame, table: str, dead_letters: str, checkpoint: str,
                       once: bool = False) -> list[StreamingQuery]:
    """First arrival per item id into ``table``; rejected records, once each, to ``dead_letters``."""
    dead = ch.rejected(item_records(stream)).dropDuplicates(ch.RECORD_KEY)
    return [start_first_arrivals(stream, table, f"{checkpoint}/kept", once=once),
            start(dead.writeStream.format("parquet").outputMode("append"), f"{checkpoint}/dead",
                  once=once, path=dead_letters)]


def start_hourly(records: DataFrame, grouping: str, table: str, checkpoint: str,
                 once: bool = False) -> StreamingQuery:
    """Append each closed window's rows of ``grouping`` ('order', 'shop' or 'product') to an hourly table.

    ``records`` are the counted item records: ``windows.counted_records`` of the
    topic, or ``dedup.kept_stream`` to count only first arrivals.
    """
    figures = windows.hourly_figures(windows.watermarked(records), HOURLY_KEYS[grouping])
    return start(figures.writeStream.format("parquet").outputMode("append"), checkpoint,
                 once=once, path=table)
