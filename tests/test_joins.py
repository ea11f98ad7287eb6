"""Salted joins give the plain join's result when one key holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.joins import hot_keys, salted_join


def test_hot_key_results_match_plain_join(spark):
    # Made-up items: product 7 holds a third of all rows, some products are unknown.
    items = spark.range(3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50 + 100).alias("product_id"))
    products = spark.range(7, 140).select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    hot = hot_keys(items, "product_id", min_rows=500)
    assert [r.product_id for r in hot.collect()] == [7]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = items.join(products, "product_id", how).select(*items.columns, *(
            ["known"] if how in ("inner", "left") else []))
        salted = salted_join(items, products, "product_id", how, "id", hot=hot, salts=8)
        assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect())), how


def test_hot_key_rows_spread_over_salts(spark):
    items = spark.range(3000).select("id", F.lit(7).alias("product_id"))
    keys = spark.createDataFrame([(7,)], "product_id long")
    salted = items.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(8)))
    per_salt = [r["count"] for r in salted.groupBy("_salt").count().collect()]
    assert len(per_salt) == 8 and max(per_salt) < 3000 / 4
    hot = hot_keys(items, "product_id", min_rows=100)
    assert salted_join(items, keys, "product_id", "left_semi", "id", hot=hot, salts=8).count() == 3000
