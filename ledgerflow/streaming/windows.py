"""Hourly event-time sales figures from the order-item stream.

Event time is the item's ``created_at``; windows are tumbling, epoch-aligned
and half-open. The watermark tolerates 10 seconds of disorder; a row is dropped
only when its window is already closed, however late it is. Distinct order counts use two chained
aggregations (per window, key and order, then per window and key) instead of a
set per group, so no state grows with the orders of a busy hour.

The same ``hourly_figures`` runs on batch DataFrames, which is what the
end-of-input drain and the all-records roll-up use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import utc_date
from ledgerflow.functions.money import divide_money, line_cost, line_revenue
from ledgerflow.operators import changes as ch
from ledgerflow.schemas import MONEY

WINDOW = "1 hour"
DISORDER = "10 seconds"
FIGURES = ["total_orders", "total_items_sold", "total_revenue", "total_cost", "total_profit",
           "average_order_value"]


def counted_records(decoded: DataFrame) -> DataFrame:
    """Accepted item records that are not deletes (an update counts again)."""
    ok = ch.accepted(decoded)
    return ok.filter(~F.coalesce(F.col("op") == F.lit("d"), F.lit(False)))


def _sums(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("quantity").alias("units"),
        F.sum(line_revenue(F.col("price"), F.col("quantity"))).alias("revenue"),
        F.sum(line_cost(F.col("cost_price"), F.col("quantity"))).alias("cost"))


def hourly_figures(items: DataFrame, keys: list[str], size: str = WINDOW) -> DataFrame:
    """Orders, units, revenue, cost, profit and average per window and ``keys``.

    ``keys=['order_id']`` gives per-order windows (total_orders is 1);
    ``keys=[]`` shop-wide windows; ``keys=['product_id']`` per-product ones.
    Records that carry a ``window`` column stay in that window.
    """
    win = F.col("window") if "window" in items.columns else F.window("created_at", size)
    if keys == ["order_id"]:
        per = _sums(items, [win.alias("window"), "order_id"]).withColumn("orders", F.lit(1))
    else:
        per_order = _sums(items, [win.alias("window"), *keys, "order_id"])
        per = per_order.groupBy("window", *keys).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    return per.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        utc_date(F.col("window.start")).alias("date"), *keys,
        F.col("orders").cast("long").alias("total_orders"),
        F.col("units").cast("long").alias("total_items_sold"),
        F.col("revenue").cast(MONEY).alias("total_revenue"),
        F.col("cost").cast(MONEY).alias("total_cost"),
        (F.col("revenue") - F.col("cost")).cast(MONEY).alias("total_profit"),
        divide_money(F.col("revenue"), F.col("orders")).alias("average_order_value"))


def watermarked(counted: DataFrame, delay: str = DISORDER, size: str = WINDOW) -> DataFrame:
    """Apply the event-time watermark; drop redelivered copies of one record.

    A copy carries the same event time as its original, so both fall into one
    window. Grouping the window's records by partition and offset removes every
    copy, and a late record still counts while its window is open. The state
    holds the records of open windows only.
    """
    return counted.withWatermark("created_at", delay).groupBy(F.window("created_at", size).alias("window"), "order_id", "product_id",
                                                               "kafka_partition", "kafka_offset").agg(
        *[F.first(c).alias(c) for c in ("quantity", "price", "cost_price")])


def hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Roll per-order hourly rows up to days, counting each order once a day."""
    per_order_day = hourly.groupBy("date", "order_id").agg(
        F.sum("total_items_sold").alias("units"), F.sum("total_revenue").alias("revenue"),
        F.sum("total_cost").alias("cost"), F.sum("total_profit").alias("profit"))
    per_day = per_order_day.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"))
    return per_day.select(
        "date", F.col("orders").cast("long").alias("total_orders"),
        F.col("units").cast("long").alias("total_items_sold"),
        F.col("revenue").cast(MONEY).alias("total_revenue"),
        F.col("cost").cast(MONEY).alias("total_cost"),
        F.col("profit").cast(MONEY).alias("total_profit"),
        divide_money(F.col("revenue"), F.col("orders")).alias("average_order_value"))
