"""How products sell over time: the effect of price changes, and a forecast for restocking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import utc_date, utc_midnight
from ledgerflow.operators.sales import completed_orders, item_sums
from ledgerflow.schemas import MONEY


def price_changes(product_periods: DataFrame) -> DataFrame:
    """(product_id, changed_at, old_price, new_price) of each period that has another price than the one before."""
    in_time = Window.partitionBy("id").orderBy("valid_from")
    return product_periods.withColumn("old_price", F.lag("price").over(in_time)).filter("price <> old_price").select(
        F.col("id").alias("product_id"), F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"))


def price_change_effect(changes: DataFrame, orders: DataFrame, items: DataFrame, days: int) -> DataFrame:
    """Units and revenue of each changed product in the ``days`` before and after its price change.

    Sales meet the changes of their product by day, so that the sales of a
    best-seller spread over as many keys as there are days.
    """
    length = F.make_dt_interval(days=F.lit(days))
    sales = completed_orders(orders).select(F.col("id").alias("order_id"), "created_at").join(
        item_sums(items, ["order_id", "product_id"]), "order_id").select(
        "product_id", utc_date(F.col("created_at")).alias("day"), "created_at", "units", "revenue")
    spanned = F.sequence(utc_date(F.col("changed_at") - length), utc_date(F.col("changed_at") + length))
    near = changes.select("product_id", "changed_at", F.explode(spanned).alias("day")).join(sales, ["product_id", "day"])
    before = (F.col("created_at") >= F.col("changed_at") - length) & (F.col("created_at") < F.col("changed_at"))
    after = (F.col("created_at") >= F.col("changed_at")) & (F.col("created_at") < F.col("changed_at") + length)
    sums = near.groupBy("product_id", "changed_at").agg(*[
        F.sum(F.when(when, F.col(figure))).alias(f"{figure}_{name}")
        for figure in ("units", "revenue") for name, when in (("before", before), ("after", after))])

    def or_zero(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return changes.join(sums, ["product_id", "changed_at"], "left").select(
        *changes.columns, or_zero("units_before", "long"), or_zero("units_after", "long"),
        or_zero("revenue_before", MONEY), or_zero("revenue_after", MONEY))


def expected_units(orders: DataFrame, items: DataFrame, start: dt.date, days: int, periods: int = 13) -> DataFrame:
    """Units of each product expected to sell in the ``days`` from ``start`` on.

    The forecast is the median of the product's sales in the last ``periods``
    stretches of ``days`` before ``start``, counted from its first sale on, so
    that a single bulk order does not raise it. Later orders have no influence.
    """
    first = F.lit(start)
    sold = completed_orders(orders).filter(F.col("created_at") < utc_midnight(first)).select(
        F.col("id").alias("order_id"), F.date_diff(first, utc_date(F.col("created_at"))).alias("age"))
    per_period = sold.join(item_sums(items, ["order_id", "product_id"]), "order_id").groupBy(
        "product_id", F.floor((F.col("age") - 1) / days).cast("int").alias("period")).agg(
        F.sum("units").alias("units"), F.max("age").alias("age"))
    # At most one row per period and product from here on.
    whole = F.greatest(F.lit(1), F.least(F.lit(periods), F.floor(F.col("age") / days).cast("int")))
    product = per_period.groupBy("product_id").agg(
        F.max("age").alias("age"), F.collect_list(F.when(F.col("period") < periods, F.struct("period", "units"))).alias("sold"))
    counted = F.transform(F.filter("sold", lambda s: s.period < F.col("whole")), lambda s: s.units)
    filled = product.withColumn("whole", whole).withColumn("units", counted).withColumn(
        "units", F.array_sort(F.concat("units", F.array_repeat(F.lit(0).cast("long"), F.col("whole") - F.size("units")))))
    middle = (F.get("units", F.floor((F.col("whole") - 1) / 2).cast("int")) + F.get("units", F.floor(F.col("whole") / 2).cast("int"))) / 2
    return filled.select("product_id", F.greatest(middle, F.lit(0.0)).cast("double").alias("expected_units"))
