"""The three-product, two-order seed shop and its changes, end to end.

All rows here are made up for the test: the seed catalog, two orders and three
items, then an order completed, an item quantity edited and an order canceled.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from ledgerflow.plans import rules
from ledgerflow.schemas import DAILY_SALES, DELETE_REQUESTS, ITEM_VERSIONS, ORDER_VERSIONS, PRODUCT_VERSIONS
from ledgerflow.sinks import deletes, summary
from ledgerflow.operators.versions import latest_items, latest_orders

T0 = dt.datetime(2025, 6, 1, 10, 0, 0)
AS_OF = dt.date(2025, 6, 1)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


PRODUCTS = [(1, "Product A", "Description of product A", D("29.99"), D("20.00"), T0, T0, T0),
            (2, "Product B", "Description of product B", D("19.99"), D("15.00"), T0, T0, T0),
            (3, "Product C", "Description of product C", D("9.99"), D("5.00"), T0, T0, T0)]
ORDERS = [(1, "John Doe", "completed", D("59.98"), T0, T0, T0),
          (2, "Jane Smith", "pending", D("29.99"), T0, T0, T0)]
ITEMS = [(1, 1, 1, 1, D("29.99"), D("20.00"), T0, T0, T0),
         (2, 1, 2, 1, D("19.99"), D("15.00"), T0, T0, T0),
         (3, 2, 3, 1, D("9.99"), D("5.00"), T0, T0, T0)]
CHANGES = [
    ("orders", (2, "Jane Smith", "completed", D("29.99"), T0, t(5), t(5))),
    ("items", (1, 1, 1, 2, D("29.99"), D("20.00"), T0, t(10), t(10))),
    ("orders", (1, "John Doe", "canceled", D("59.98"), T0, t(15), t(15))),
]
CURRENT = [(1, 2, "49.98", "35.00", "14.98", "49.98"), (2, 3, "59.97", "40.00", "19.97", "29.98"),
           (2, 4, "89.96", "60.00", "29.96", "44.98"), (1, 1, "9.99", "5.00", "4.99", "9.99")]
RAW = [(1, 2, "49.98", "35.00", "14.98", "49.98"), (2, 3, "59.97", "40.00", "19.97", "29.98"),
       (2, 5, "119.95", "80.00", "39.95", "59.97"), (2, 5, "119.95", "80.00", "39.95", "59.97")]


def write_shop(spark, folder, orders, items):
    spark.createDataFrame(PRODUCTS, PRODUCT_VERSIONS).write.mode("overwrite").parquet(f"{folder}/product_versions.parquet")
    spark.createDataFrame(orders, ORDER_VERSIONS).write.mode("overwrite").parquet(f"{folder}/order_versions.parquet")
    spark.createDataFrame(items, ITEM_VERSIONS).write.mode("overwrite").parquet(f"{folder}/item_versions.parquet")


def figures(df):
    rows = df.collect()
    assert len(rows) == 1 and rows[0].date == AS_OF
    r = rows[0]
    return (r.total_orders, r.total_items_sold, str(r.total_revenue), str(r.total_cost),
            str(r.total_profit), str(r.average_order_value))


def steps():
    orders, items = list(ORDERS), list(ITEMS)
    yield list(orders), list(items)
    for table, row in CHANGES:
        (orders if table == "orders" else items).append(row)
        yield list(orders), list(items)


def test_seed_deletes(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    write_shop(spark, folder, ORDERS, ITEMS)
    reqs = [(1, 1, None, t(30)), (2, 1, None, t(31)), (3, None, 1, t(32)), (4, None, 2, t(33)),
            (5, None, 3, t(34)), (6, 99, None, t(35))]
    spark.createDataFrame(reqs, DELETE_REQUESTS).write.parquet(f"{folder}/delete_requests.parquet")
    assert sorted(map(tuple, rules.cascade_delete_orders(spark, folder).collect())) == [(1, 1), (2, 1)]
    decisions = rules.restrict_delete_products(spark, folder)
    assert all(r.blocked and not r.allowed for r in decisions.collect())
    orders = latest_orders(spark.read.parquet(f"{folder}/order_versions.parquet"))
    items = latest_items(spark.read.parquet(f"{folder}/item_versions.parquet"))
    o, i = deletes.apply_order_deletes(orders, items, spark.read.parquet(f"{folder}/delete_requests.parquet"),
                                       spark.read.parquet(f"{folder}/order_versions.parquet"))
    assert [r.id for r in o.collect()] == [2] and [r.id for r in i.collect()] == [3]
    products = spark.read.parquet(f"{folder}/product_versions.parquet")
    assert deletes.apply_product_deletes(products, decisions).count() == 3


def test_refresh_replaces_range_and_reruns_cleanly(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    write_shop(spark, folder, ORDERS + [CHANGES[0][1]], ITEMS)
    stale = [(AS_OF - dt.timedelta(days=5), 9, 9, D("1.00"), D("1.00"), D("0.00"), D("0.11")),
             (AS_OF - dt.timedelta(days=1), 7, 7, D("7.00"), D("7.00"), D("0.00"), D("1.00")),
             (AS_OF, 5, 5, D("5.00"), D("5.00"), D("0.00"), D("1.00")),
             (AS_OF, 5, 5, D("5.00"), D("5.00"), D("0.00"), D("1.00"))]
    spark.createDataFrame(stale, DAILY_SALES).write.parquet(f"{folder}/daily_sales_stats.parquet")
    root = os.path.join(folder, "summary")
    summary.seed_summary(spark, folder, root)
    first = sorted(map(tuple, summary.refresh_daily_sales(spark, folder, root, as_of=AS_OF).collect()))
    again = sorted(map(tuple, summary.refresh_daily_sales(spark, folder, root, as_of=AS_OF).collect()))
    assert first == again
    assert [r[0] for r in first] == [AS_OF - dt.timedelta(days=5), AS_OF]
    assert first[1][1:3] == (2, 3)
    empty = summary.refresh_daily_sales(spark, folder, root, as_of=AS_OF + dt.timedelta(days=30))
    assert sorted(map(tuple, empty.collect())) == first
