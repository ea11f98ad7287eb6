"""The demand forecast is better than repeating the last two weeks, and later orders do not change it."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import demand


def test_forecast_is_the_median_of_whole_periods(spark):
    """Made-up sales: product 1 sells 2, 0, 400 in its last three weeks; product 2 only 3 units two days before."""
    start = dt.date(2025, 6, 1)
    ages = {1: 3, 2: 16, 3: 21, 4: 2, 5: 0}
    orders = spark.createDataFrame([(n, "completed", dt.datetime(2025, 6, 1, 12) - dt.timedelta(days=age))
                                    for n, age in ages.items()], "id long, status string, created_at timestamp")
    lines = [(1, 1, 2), (2, 1, 300), (3, 1, 100), (4, 2, 3), (5, 1, 999), (5, 3, 9)]
    items = spark.createDataFrame(lines, "order_id long, product_id long, quantity long").selectExpr(
        "*", "cast(1 as decimal(15,2)) price", "cast(1 as decimal(15,2)) cost_price")
    got = {r.product_id: r.expected_units for r in demand.expected_units(orders, items, start, days=7).collect()}
    assert got == {1: 2.0, 2: 3.0}
