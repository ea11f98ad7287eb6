"""Alerts for orders that are still pending some hours after they arrived.

The state store keeps, per order id, its opening record and the first time it
moved on. Each micro-batch passes on the ids it touched; pending orders then wait
in a small table until they fall due, so that table holds only the orders of the
last ``hours``. Time is the newest arrival time in the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import changes as ch
from ledgerflow.sinks.tables import write_batch
from ledgerflow.sources.tables import read_if_written
from ledgerflow.streaming.runner import start

PENDING = "pending"
ALERT_COLUMNS = ["id", "customer_name", "total_amount", "opened_at", "due_at"]
ALERT_DDL = "id long, customer_name string, total_amount decimal(15,2), opened_at timestamp, due_at timestamp"
WAITING_DDL = f"{ALERT_DDL}, moved_at timestamp, newest timestamp, batch_id long"


def order_progress(stream: DataFrame) -> DataFrame:
    """Per order id: opening record, first move away from pending, and the batches that first and last
    touched it. The row without an id carries the newest arrival time of all records."""
    topic = ch.topic_records(stream, "orders")
    moved = (F.col("status") != PENDING) | F.coalesce(F.col("op") == "d", F.lit(False))
    changes = ch.accepted(ch.decode(topic, "orders")).select(
        "id", "kafka_offset", "kafka_ts", F.struct(
            "customer_name", "total_amount", F.col("kafka_ts").alias("opened_at"), moved.alias("moved")).alias("record"),
        F.when(moved, F.col("kafka_ts")).alias("moved_at"))
    empty = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema}
    clock = topic.select(*[c if c == "kafka_ts" else empty[c] for c in changes.columns])
    return changes.unionByName(clock).withColumn("seen", F.current_timestamp()).groupBy("id").agg(
        F.min_by("record", "kafka_offset").alias("opening"), F.min("moved_at").alias("moved_at"),
        F.max("kafka_ts").alias("newest"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def alert_batch(progress: DataFrame, batch_id: int, hours: int, alerts: str, waiting: str) -> None:
    """Write the alerts that fall due with this batch and keep the orders that still wait.

    The waiting orders alternate between two slots, so that a replayed batch
    finds what was there before it.
    """
    spark = progress.sparkSession
    before = read_if_written(spark, f"{waiting}/slot={(batch_id + 1) % 2}", WAITING_DDL)
    before = spark.createDataFrame([], WAITING_DDL) if before is None else before
    before = before.filter(F.col("batch_id") < batch_id)
    progress = progress.persist()
    try:
        last, now = (df.agg(F.max(F.unix_micros("newest"))).first()[0] for df in (before, progress))
        clock_before, clock = (F.timestamp_micros(F.lit(t).cast("long")) for t in (last, max(last or 0, now or 0)))
        touched = progress.filter("id IS NOT NULL AND NOT opening.moved").select(
            "id", "opening.customer_name", "opening.total_amount", "opening.opened_at",
            (F.col("opening.opened_at") + F.make_dt_interval(hours=F.lit(hours))).alias("due_at"), "moved_at",
            (F.col("first_seen") == F.col("last_seen")).alias("_new"))
        # An order that fell due in an earlier batch has been judged already.
        touched = touched.filter(F.col("_new") | clock_before.isNull() | (F.col("due_at") > clock_before))
        kept = before.filter("id IS NOT NULL").join(progress.select("id"), "id", "left_anti")
        orders = kept.select(*ALERT_COLUMNS, "moved_at").unionByName(touched.drop("_new")).filter(
            "moved_at IS NULL OR moved_at >= due_at")
        is_due = F.col("due_at") <= clock
        write_batch(orders.filter(is_due).select(*ALERT_COLUMNS), alerts, batch_id)
        mark = spark.range(1).select(F.lit(None).cast("long").alias("id"))
        (orders.filter(~is_due).unionByName(mark, allowMissingColumns=True)
         .withColumn("newest", clock).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{waiting}/slot={batch_id % 2}"))
    finally:
        progress.unpersist()


def start_stalled_orders(stream: DataFrame, alerts: str, checkpoint: str, hours: int = 24,
                         once: bool = False) -> StreamingQuery:
    """Append to ``alerts`` each order still pending ``hours`` after it arrived, once, when it falls due.

    A restart with the same checkpoint neither loses nor repeats alerts. A
    partition that lags by more than ``hours`` may report a move too late to
    prevent an alert.
    """
    def each(progress: DataFrame, batch_id: int) -> None:
        alert_batch(progress, batch_id, hours, alerts, f"{alerts}/_waiting")

    return start(order_progress(stream).writeStream.outputMode("update").foreachBatch(each), checkpoint, once=once)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts written so far."""
    table = read_if_written(spark, alerts)
    return spark.createDataFrame([], ALERT_DDL) if table is None else table.select(*ALERT_COLUMNS)
