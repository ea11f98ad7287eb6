"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.sales import completed_orders


def bought_together(orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that share most completed orders with each product.

    ``orders`` and ``items`` hold current state. Each unordered pair of a basket
    is made once and counted before the shuffle, so a best-seller's pairs reach
    the counting step as one row per companion and task. Adaptive execution
    splits the pairing of very large orders.
    """
    completed = completed_orders(orders).select(F.col("id").alias("order_id"))
    baskets = items.select("order_id", "product_id").distinct().join(completed, "order_id", "left_semi")
    others = baskets.withColumnRenamed("product_id", "companion_id")
    pairs = (baskets.join(others, "order_id").filter("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("baskets_together")))
    both_ways = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                               F.col("product_id").alias("companion_id"), "baskets_together"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("baskets_together"), "companion_id")
    top = both_ways.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    return top.join(sold, "product_id").select(
        "product_id", "rank", "companion_id", "baskets_together", "baskets",
        (F.col("baskets_together") / F.col("baskets")).alias("share"))
