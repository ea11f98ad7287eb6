"""Streaming jobs run over a landed topic until its end, returning their tables.

Each function starts the long-lived job of ``ledgerflow.streaming`` with an
``availableNow`` trigger against the topic file of a tables folder, waits for
it to catch up, and reads back what it wrote. Checkpoints and outputs go to a
fresh folder under the session's checkpoint root, so a rerun never sees an
earlier run's state.

Windowed jobs also close the windows still open at the end of input, the way
a bounded source ends with a final watermark: the stream appends every window
its watermark closed, and the remaining windows (those ending after the final
watermark) are computed from the same records in batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import changes as ch
from ledgerflow.operators import completeness
from ledgerflow.operators.lateness import late_counts_per_window, late_records, late_share_by_partition
from ledgerflow.session import default_parallelism, run_folder
from ledgerflow.sinks.tables import read_batches
from ledgerflow.sources.tables import read_table, spread, table_path
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming import daily as daily_stream
from ledgerflow.streaming import dedup, ingest, missing_orders, pipelines, stalled, state, windows
from ledgerflow.streaming.runner import run_to_end, start

INGEST_DDL = {
    "order_items": ("id long, order_id long, product_id long, quantity long, price decimal(15,2), "
                    "cost_price decimal(15,2), created_at timestamp, updated_at timestamp, "
                    "kafka_timestamp timestamp, op string, kafka_partition int, kafka_offset long"),
    "orders": ("id long, customer_name string, status string, total_amount decimal(15,2), "
               "created_at timestamp, updated_at timestamp, kafka_timestamp timestamp, op string, "
               "kafka_partition int, kafka_offset long"),
    "products": ("id long, name string, description string, price decimal(15,2), "
                 "cost_price decimal(15,2), created_at timestamp, updated_at timestamp, "
                 "kafka_timestamp timestamp, op string, kafka_partition int, kafka_offset long"),
}
HOURLY_DDL = ("window_start timestamp, window_end timestamp, date date, {keys}total_orders long, "
              "total_items_sold long, total_revenue decimal(15,2), total_cost decimal(15,2), "
              "total_profit decimal(15,2), average_order_value decimal(15,2)")


def topic_file(tables_dir: str) -> str:
    """The landed topic file of a tables folder."""
    return table_path(tables_dir, "cdc_messages")


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic as a stream. A landed topic is one file, read by a single
    task per micro-batch, so each batch is spread over the cores before decoding."""
    return read_topic_stream(spark, topic_file(tables_dir),
                             min_partitions=default_parallelism(spark))


def _ingest(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    run = run_folder(spark, f"ingest-{entity}")
    stream = topic_stream(spark, tables_dir)
    query = ingest.start_ingest(stream, entity, f"{run}/table", f"{run}/dead_letters",
                                f"{run}/checkpoint", once=True)
    run_to_end(query)
    cols = ingest.ingest_columns(entity)
    return read_batches(spark, f"{run}/table", INGEST_DDL[entity]).select(*cols)


def ingest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, append-only item table the ingestion stream writes."""
    return _ingest(spark, tables_dir, "order_items")


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, append-only order table the ingestion stream writes."""
    return _ingest(spark, tables_dir, "orders")


def ingest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, append-only product table the ingestion stream writes."""
    return _ingest(spark, tables_dir, "products")


def _last_watermark(query) -> str | None:
    marks = [(p.get("eventTime") or {}).get("watermark") for p in query.recentProgress]
    marks = [m for m in marks if m]
    return marks[-1] if marks else None


COUNTED_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "op", "id", "order_id", "product_id",
                   "quantity", "price", "cost_price", "created_at", "updated_at"]


def _batch_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counted item records of a landed topic as a batch, copies removed
    from the decoded rows (a fraction of the payload bytes)."""
    recs = spread(ch.topic_records(read_table(spark, tables_dir, "cdc_messages"), "order_items"))
    decoded = ch.decode(recs, "order_items")
    return windows.counted_records(decoded).select(*COUNTED_COLUMNS).distinct()


def run_hourly(spark: SparkSession, stream: DataFrame, records: DataFrame | None, keys: list[str],
               first_only: bool, label: str = "hourly") -> DataFrame:
    """Run the hourly stream to the end of its input, then close the open windows.

    ``records`` are the counted records of the same input as a batch
    DataFrame; windows that end after the final watermark are computed from
    them, the rest come from what the stream appended. With ``first_only``
    both read the table of first arrivals, which is filled from ``stream`` first.
    """
    run = run_folder(spark, label)
    grouping = {(): "shop", ("order_id",): "order", ("product_id",): "product"}[tuple(keys)]
    if first_only:
        run_to_end(pipelines.start_first_arrivals(stream, f"{run}/kept", f"{run}/kept_checkpoint", once=True))
        counted, records = dedup.kept_stream(spark, f"{run}/kept"), dedup.read_kept(spark, f"{run}/kept")
    else:
        counted = windows.counted_records(pipelines.item_records(stream))
    query = pipelines.start_hourly(counted, grouping, f"{run}/hourly", f"{run}/checkpoint", once=True)
    run_to_end(query)
    ddl = HOURLY_DDL.format(keys="".join(f"{k} long, " for k in keys))
    emitted = spark.read.schema(ddl).parquet(f"{run}/hourly")
    mark = _last_watermark(query)
    rest = records
    if mark:
        rest = rest.filter(F.col("created_at") > F.to_timestamp(F.lit(mark)) - F.expr("INTERVAL 1 HOUR"))
    open_windows = windows.hourly_figures(rest, keys).join(
        emitted.select("window_start", *keys), ["window_start", *keys], "left_anti")
    return emitted.unionByName(open_windows.select(*emitted.columns))


def _hourly(spark: SparkSession, tables_dir: str, keys: list[str], first_only: bool) -> DataFrame:
    return run_hourly(spark, topic_stream(spark, tables_dir),
                      None if first_only else _batch_counted(spark, tables_dir), keys, first_only)


def hourly_order_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per order and event-time hour from the item stream (10 s tolerance)."""
    return _hourly(spark, tables_dir, ["order_id"], first_only=False)


def hourly_shop_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop-wide figures per event-time hour from the item stream."""
    return _hourly(spark, tables_dir, [], first_only=False)


def hourly_product_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per product and event-time hour from the item stream."""
    return _hourly(spark, tables_dir, ["product_id"], first_only=False)


def hourly_order_sales_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order hourly figures counting only each item's first arrival."""
    return _hourly(spark, tables_dir, ["order_id"], first_only=True)


def hourly_shop_sales_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop-wide hourly figures counting only each item's first arrival."""
    return _hourly(spark, tables_dir, [], first_only=True)


def hourly_sales_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order hourly figures over every counted record, rolled up to days."""
    hourly = windows.hourly_figures(_batch_counted(spark, tables_dir), ["order_id"])
    return windows.hourly_to_daily(hourly)


def late_item_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted item records that arrive too late for the tolerance, with how far behind."""
    return late_records(_batch_counted(spark, tables_dir))


def late_events_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many counted item records each hour had and how many arrived too late."""
    return late_counts_per_window(_batch_counted(spark, tables_dir))


def dedup_item_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival per item id, kept forever; rejected records to dead letters."""
    run = run_folder(spark, "dedup-ingest")
    stream = topic_stream(spark, tables_dir)
    for query in pipelines.start_dedup_ingest(stream, f"{run}/items", f"{run}/dead_letters",
                                              f"{run}/checkpoint", once=True):
        run_to_end(query)
    return dedup.read_kept(spark, f"{run}/items")


def dedup_items_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats of an item id dropped within the 10-second bound (bounded state)."""
    run = run_folder(spark, "dedup-watermark")
    stream = topic_stream(spark, tables_dir)
    decoded = ch.decode(ch.topic_records(stream, "order_items"), "order_items")
    kept = dedup.within_watermark(dedup.candidates(decoded))
    query = start(kept.writeStream.format("parquet").outputMode("append"), f"{run}/checkpoint",
                  once=True, path=f"{run}/items")
    run_to_end(query)
    return spark.read.schema(dedup.KEPT_SCHEMA).parquet(f"{run}/items")


def upsert_order_items_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item state table a merging stream keeps, after the whole topic."""
    run = run_folder(spark, "item-state")
    root = f"{run}/state"
    stream = ch.topic_records(topic_stream(spark, tables_dir), "order_items")

    def each(batch: DataFrame, batch_id: int) -> None:
        state.upsert_batch(batch, batch_id, "order_items", root)

    query = start(stream.writeStream.foreachBatch(each), f"{run}/checkpoint", once=True)
    run_to_end(query)
    return state.read_state(spark, root, state.state_ddl("order_items"))


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales a stream keeps current from the order and item topics."""
    run = run_folder(spark, "daily-stream")
    stream = topic_stream(spark, tables_dir)
    query = daily_stream.start_daily_sales(stream, f"{run}/state", f"{run}/checkpoint", once=True)
    run_to_end(query)
    return daily_stream.read_daily(spark, f"{run}/state")


def hourly_late_share_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of item records that arrive too late, per topic partition and day, to find stalling partitions."""
    return late_share_by_partition(_batch_counted(spark, tables_dir))


def ingested_outcomes(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """What became of each landed record in the tables that ``pipelines.start_cdc_ingest`` wrote under ``root``."""
    position = "kafka_partition int, kafka_offset long"
    stored = [read_batches(spark, f"{root}/{entity}", position).select(
        F.lit(topic).alias("topic"), "kafka_partition", "kafka_offset") for entity, topic in ch.ENTITY_TOPICS.items()]
    dead = [read_batches(spark, f"{root}/dead_letters/{entity}", f"topic string, {position}").select(*ch.RECORD_KEY)
            for entity in ch.ENTITY_TOPICS]
    return completeness.record_outcomes(messages, reduce(DataFrame.unionByName, stored),
                                        reduce(DataFrame.unionByName, dead))


def _ingested_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "ingest-audit")
    for query in pipelines.start_cdc_ingest(topic_stream(spark, tables_dir), run, once=True):
        run_to_end(query)
    return ingested_outcomes(spark, read_table(spark, tables_dir, "cdc_messages"), run)


def ingest_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all three topics, then account for every landed record per topic partition."""
    return completeness.partition_totals(_ingested_run(spark, tables_dir))


def misplaced_ingest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all three topics, then list each record that was lost or written twice."""
    return completeness.misplaced_records(_ingested_run(spark, tables_dir))


def stalled_orders_stream(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Orders still pending ``hours`` after they arrived."""
    run = run_folder(spark, "stalled-orders")
    run_to_end(stalled.start_stalled_orders(topic_stream(spark, tables_dir), f"{run}/alerts",
                                            f"{run}/checkpoint", hours, once=True))
    return stalled.read_alerts(spark, f"{run}/alerts")


def missing_order_alerts_stream(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """New order items whose order has not arrived ``minutes`` after them."""
    run = run_folder(spark, "missing-orders")
    run_to_end(missing_orders.start_missing_orders(topic_stream(spark, tables_dir), f"{run}/alerts",
                                                   f"{run}/checkpoint", minutes, once=True))
    return missing_orders.read_alerts(spark, f"{run}/alerts")
