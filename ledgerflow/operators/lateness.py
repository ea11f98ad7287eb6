"""Which records arrive too late for the disorder tolerance, judged in arrival order.

For each record the watermark is the largest event time among records with a
strictly earlier arrival time, minus the tolerance. That is a running maximum
over the whole topic in arrival order; it is computed without a
single-partition window: the records are range-partitioned on arrival time, a
running maximum runs within each range, and the maxima of all earlier ranges
(one row per range) are folded in from a small broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import utc_date
from ledgerflow.session import checkpoint_root

DISORDER_SECONDS = 10


def with_watermark_seen(records: DataFrame, arrival: str = "kafka_ts",
                        event: str = "created_at") -> DataFrame:
    """Add ``watermark``: max ``event`` over strictly earlier ``arrival``, minus
    the tolerance (NULL for records with no earlier arrival)."""
    checkpoint_root(records.sparkSession)
    arrival_us = F.unix_micros(F.col(arrival))
    ranged = (records.withColumn("_at", arrival_us).repartitionByRange("_at")
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    per_range = ranged.groupBy("_pid").agg(F.max(event).alias("_range_max"))
    earlier = per_range.select(
        "_pid", F.max("_range_max").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = Window.partitionBy("_pid").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("_local", F.max(event).over(inside))
    joined = seen.join(F.broadcast(earlier), "_pid")
    top = F.greatest(F.col("_local"), F.col("_before"))
    return joined.withColumn(
        "watermark", top - F.expr(f"INTERVAL {DISORDER_SECONDS} SECONDS")).drop(
        "_at", "_pid", "_local", "_before")


LATE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "id", "order_id", "created_at"]


def late_records(records: DataFrame) -> DataFrame:
    """Records whose event time is at or before their watermark, with lateness."""
    marked = with_watermark_seen(records.select(*LATE_COLUMNS))
    late = marked.filter(F.col("created_at") <= F.col("watermark"))
    return late.select(
        "kafka_partition", "kafka_offset", "id", "order_id", "created_at", "watermark",
        (F.unix_seconds("watermark") - F.unix_seconds("created_at") + DISORDER_SECONDS)
        .cast("long").alias("lateness_seconds"))


def late_counts_per_window(records: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per event-time window: counted records, how many were late, and the
    largest lateness in seconds (0 when none was late)."""
    marked = with_watermark_seen(records.select("kafka_ts", "created_at"))
    is_late = F.coalesce(F.col("created_at") <= F.col("watermark"), F.lit(False))
    lateness = F.when(is_late, F.unix_seconds("watermark") - F.unix_seconds("created_at")
                      + DISORDER_SECONDS)
    per = marked.groupBy(F.window("created_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_late, F.lit(1))).alias("late_records"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_seconds"))
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("records").cast("long").alias("records"),
                      F.col("late_records").cast("long").alias("late_records"),
                      "max_lateness_seconds")


def late_share_by_partition(records: DataFrame) -> DataFrame:
    """Per topic partition and UTC arrival day: counted records and the share that came too late."""
    marked = with_watermark_seen(records.select("kafka_partition", "kafka_ts", "created_at"))
    is_late = F.col("created_at") <= F.col("watermark")
    per = marked.groupBy("kafka_partition", utc_date(F.col("kafka_ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(is_late, F.lit(1))).alias("late_records"))
    return per.withColumn("late_share", F.col("late_records") / F.col("records"))
