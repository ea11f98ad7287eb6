"""Alerts for order items whose order does not arrive in time.

One state store serves both topics: per item id it keeps the opening record, per
order id the first arrival. An item record also touches the entry of its order,
so each micro-batch passes on the arrival of every order that its items name,
however long ago that was. Items without their order wait in a small table until
they fall due, so that table holds only the items of the last ``minutes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import changes as ch
from ledgerflow.sinks.tables import write_batch
from ledgerflow.sources.tables import read_if_written
from ledgerflow.streaming.runner import start

ALERT_COLUMNS = ["id", "order_id", "arrived_at", "due_at"]
ALERT_DDL = "id long, order_id long, arrived_at timestamp, due_at timestamp"
WAITING_DDL = f"{ALERT_DDL}, items_until timestamp, orders_until timestamp, batch_id long"


def arrivals(stream: DataFrame) -> DataFrame:
    """Per (kind, id) what is known so far: an item's opening record, an order's first arrival.

    The rows of kind 'items until' and 'orders until' carry the newest arrival time of each topic.
    """
    items = ch.accepted(ch.decode(ch.topic_records(stream, "order_items"), "order_items"))
    opening = F.struct("order_id", "kafka_ts", F.coalesce(F.col("op") == "d", F.lit(False)).alias("deleted"))
    both = F.explode(F.array(F.struct(F.lit("item").alias("kind"), "id"),
                             F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id"))))
    named = items.select(both.alias("entry"), "kafka_offset", opening.alias("record")).select("entry.*", "kafka_offset", "record")
    orders = ch.accepted(ch.decode(ch.topic_records(stream, "orders"), "orders")).select(
        F.lit("order").alias("kind"), "id", F.col("kafka_ts").alias("arrived"))
    clock = [ch.topic_records(stream, entity).select(F.lit(kind).alias("kind"), F.col("kafka_ts").alias("newest"))
             for entity, kind in (("order_items", "items until"), ("orders", "orders until"))]
    rows = named
    for part in (orders, *clock):
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.withColumn("seen", F.current_timestamp()).groupBy("kind", "id").agg(
        F.min_by("record", "kafka_offset").alias("opening"), F.min("arrived").alias("arrived"),
        F.max("newest").alias("newest"), (F.min("seen") == F.max("seen")).alias("is_new"))


def alert_batch(known: DataFrame, batch_id: int, minutes: int, alerts: str, waiting: str) -> None:
    """Write the alerts that fall due with this batch and keep the items that still wait.

    The waiting items alternate between two slots, so that a replayed batch
    finds what was there before it.
    """
    spark = known.sparkSession
    before = read_if_written(spark, f"{waiting}/slot={(batch_id + 1) % 2}", WAITING_DDL)
    before = spark.createDataFrame([], WAITING_DDL) if before is None else before
    before = before.filter(F.col("batch_id") < batch_id)
    known = known.persist()
    try:
        last = before.agg(F.max(F.unix_micros("items_until")), F.max(F.unix_micros("orders_until"))).first()
        now = known.agg(*[F.max(F.when(F.col("kind") == kind, F.unix_micros("newest")))
                          for kind in ("items until", "orders until")]).first()
        until = [max((t for t in pair if t is not None), default=None) for pair in zip(last, now)]
        items_until, orders_until = (F.timestamp_micros(F.lit(t).cast("long")) for t in until)
        opened = known.filter("kind = 'item' AND is_new AND NOT opening.deleted").select(
            "id", "opening.order_id", F.col("opening.kafka_ts").alias("arrived_at"),
            (F.col("opening.kafka_ts") + F.make_dt_interval(mins=F.lit(minutes))).alias("due_at"))
        there = known.filter("kind = 'order' AND arrived IS NOT NULL").select(F.col("id").alias("order_id"), "arrived")
        missing = before.filter("id IS NOT NULL").select(*ALERT_COLUMNS).unionByName(opened).join(
            there, "order_id", "left").filter("arrived IS NULL OR arrived > due_at").select(*ALERT_COLUMNS)
        # Both topics must have passed the due time; one that has not begun holds all alerts back.
        is_due = F.coalesce((F.col("due_at") <= items_until) & (F.col("due_at") <= orders_until), F.lit(False))
        write_batch(missing.filter(is_due), alerts, batch_id)
        mark = spark.range(1).select(F.lit(None).cast("long").alias("id"))
        (missing.filter(~is_due).unionByName(mark, allowMissingColumns=True)
         .withColumn("items_until", items_until).withColumn("orders_until", orders_until)
         .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{waiting}/slot={batch_id % 2}"))
    finally:
        known.unpersist()


def start_missing_orders(stream: DataFrame, alerts: str, checkpoint: str, minutes: int = 60,
                         once: bool = False) -> StreamingQuery:
    """Append to ``alerts`` each new item whose order has not arrived ``minutes`` after it, once, when it falls due.

    A restart with the same checkpoint neither loses nor repeats alerts. An
    order in a partition that lags by more than ``minutes`` may come too late
    to prevent an alert.
    """
    def each(known: DataFrame, batch_id: int) -> None:
        alert_batch(known, batch_id, minutes, alerts, f"{alerts}/_waiting")

    return start(arrivals(stream).writeStream.outputMode("update").foreachBatch(each), checkpoint, once=once)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts written so far."""
    table = read_if_written(spark, alerts)
    return spark.createDataFrame([], ALERT_DDL) if table is None else table.select(*ALERT_COLUMNS)
