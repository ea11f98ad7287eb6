"""Sales figures over orders and their items.

Every figure uses the price and cost stored on the item, never the order's
``total_amount``. Items are summed per order (or per order and product)
before the join, so the join sees one row per order, hot orders with
hundreds of items are combined map-side, and ``total_orders`` becomes a
plain count instead of a distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import lookback_start, utc_date
from ledgerflow.functions.money import divide_money, line_cost, line_revenue
from ledgerflow.schemas import MONEY

COMPLETED = "completed"

SALES_COLUMNS = ["date", "total_orders", "total_items_sold", "total_revenue", "total_cost",
                 "total_profit", "average_order_value"]


def recent_current_state(order_versions: DataFrame, item_versions: DataFrame,
                         start: Column) -> tuple[DataFrame, DataFrame]:
    """Current orders and items restricted to what a report from ``start`` can use.

    An order can only qualify if one of its versions was created at or after
    ``start`` (its current version must be), and an item can only join such
    an order if one of its versions names it. Reducing just those ids' versions
    gives exactly the rows the full reduction would give for them, while the
    sort-based reduction runs over the recent slice instead of all history.
    The candidate sets are found from two columns with the date filter pushed
    to the scan; adaptive execution broadcasts them when they are small.
    """
    from ledgerflow.operators.versions import latest_items, latest_orders
    candidates = order_versions.filter(F.col("created_at") >= start).select("id").distinct()
    orders = latest_orders(order_versions.join(candidates, "id", "left_semi"))
    item_ids = (item_versions.join(candidates.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
                .select("id").distinct())
    items = latest_items(item_versions.join(item_ids, "id", "left_semi"))
    return orders, items


def completed_orders(orders: DataFrame, start: Column | None = None) -> DataFrame:
    """Orders whose status is exactly 'completed' created at or after ``start``."""
    keep = F.col("status") == F.lit(COMPLETED)
    if start is not None:
        keep = keep & (F.col("created_at") >= start)
    return orders.filter(keep)


def item_sums(items: DataFrame, keys: list[str]) -> DataFrame:
    """Units, revenue and cost of items summed per ``keys``."""
    return items.groupBy(*keys).agg(
        F.sum("quantity").alias("units"),
        F.sum(line_revenue(F.col("price"), F.col("quantity"))).alias("revenue"),
        F.sum(line_cost(F.col("cost_price"), F.col("quantity"))).alias("cost"),
        F.count(F.lit(1)).alias("lines"),
    )


def finish_sales(grouped: DataFrame, orders_col: str = "total_orders") -> DataFrame:
    """Cast the sums to the summary types and add profit and average order value."""
    return grouped.select(
        *[c for c in grouped.columns if c not in (orders_col, "units", "revenue", "cost")],
        F.col(orders_col).cast("long").alias("total_orders"),
        F.col("units").cast("long").alias("total_items_sold"),
        F.col("revenue").cast(MONEY).alias("total_revenue"),
        F.col("cost").cast(MONEY).alias("total_cost"),
        (F.col("revenue") - F.col("cost")).cast(MONEY).alias("total_profit"),
        divide_money(F.col("revenue"), F.col(orders_col)).alias("average_order_value"),
    )


def daily_sales(orders: DataFrame, items: DataFrame, as_of: dt.date | None = None,
                lookback_days: int | None = 1) -> DataFrame:
    """Per UTC creation day of completed orders: orders, units, revenue, cost,
    profit and average order value.

    ``orders`` must hold one row per order id (current state). Orders created
    before midnight of ``as_of - lookback_days`` are left out; there is no upper
    bound. ``lookback_days=None`` keeps all history.
    """
    start = lookback_start(as_of, lookback_days) if as_of is not None else None
    kept = completed_orders(orders, start).select(
        F.col("id").alias("order_id"), utc_date(F.col("created_at")).alias("date"))
    per_order = item_sums(items, ["order_id"])
    joined = kept.join(per_order, "order_id", "inner")
    per_day = joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    return finish_sales(per_day).select(*SALES_COLUMNS)


def daily_sales_all_versions(order_versions: DataFrame, item_versions: DataFrame,
                             as_of: dt.date | None = None,
                             lookback_days: int | None = None) -> DataFrame:
    """Daily sales over every stored version as it is: each completed order row
    pairs with every item row of that order id, so edits inflate the sums and a
    later cancellation is missed."""
    start = lookback_start(as_of, lookback_days) if as_of is not None else None
    kept = completed_orders(order_versions, start).select(
        F.col("id").alias("order_id"), utc_date(F.col("created_at")).alias("date"))
    items = item_versions
    if start is not None:
        # Only items of the kept order rows can pair; with a bounded lookback
        # that set is small and the item table is filtered before summing.
        items = items.join(kept.select("order_id").distinct(), "order_id", "left_semi")
    per_order = item_sums(items, ["order_id"])
    pairs = kept.join(per_order, "order_id", "inner")
    per_order_day = pairs.groupBy("date", "order_id").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"))
    per_day = per_order_day.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    return finish_sales(per_day).select(*SALES_COLUMNS)


def sales_by_product_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per (UTC creation day, product) of completed orders over all history.

    Items are first summed per (order, product), which both shrinks the join and
    makes ``total_orders`` a count; the hot best-seller is combined map-side.
    """
    kept = completed_orders(orders).select(
        F.col("id").alias("order_id"), utc_date(F.col("created_at")).alias("date"))
    per_line = item_sums(items, ["order_id", "product_id"])
    joined = kept.join(per_line, "order_id", "inner")
    grouped = joined.groupBy("date", "product_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    return finish_sales(grouped).select(
        "date", "product_id", "total_orders", "total_items_sold", "total_revenue",
        "total_cost", "total_profit")


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each current order's stored total next to the sum of its current items."""
    per_order = item_sums(items, ["order_id"]).withColumnRenamed("order_id", "id")
    joined = orders.join(per_order, "id", "left")
    items_total = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    return joined.select(
        "id", "status", "total_amount",
        items_total.alias("items_total"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("item_count"),
        (F.col("total_amount") - items_total).cast(MONEY).alias("difference"),
    )


def reversed_completions(order_versions: DataFrame) -> DataFrame:
    """Orders completed at some point whose current status is not 'completed'.

    One aggregation per order id gives both the current version and the first
    completion time, so the version table is shuffled once.
    """
    from ledgerflow.operators.versions import ORDER_TIE_BREAK, VERSION_ORDER
    order = VERSION_ORDER + ORDER_TIE_BREAK
    per_id = order_versions.groupBy("id").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("_cur"),
        F.min(F.when(F.col("status") == F.lit(COMPLETED), F.col("updated_at"))).alias("first_completed_at"))
    reversed_ = per_id.filter(F.col("first_completed_at").isNotNull()
                              & (F.col("_cur.status") != F.lit(COMPLETED)))
    return reversed_.select("id", F.col("_cur.status").alias("current_status"), "first_completed_at",
                            F.col("_cur.updated_at").alias("current_updated_at"))


def status_transitions(order_versions: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each order, per UTC day
    of the later version: (date, from_status, to_status, transitions).

    Versions are ordered as the current-version choice orders them; exact
    repeats count once. The window is partitioned by order id, so each task
    only ever holds one order's versions at a time.
    """
    from ledgerflow.operators.versions import ORDER_TIE_BREAK, VERSION_ORDER
    order = [F.col(c).asc_nulls_first() for c in VERSION_ORDER + ORDER_TIE_BREAK]
    w = Window.partitionBy("id").orderBy(*order)
    steps = order_versions.distinct().withColumn("from_status", F.lag("status").over(w))
    changed = steps.filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
    return (changed.groupBy(utc_date(F.col("updated_at")).alias("date"), "from_status",
                            F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).cast("long").alias("transitions")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month in which customers first bought, how many of them bought in each month from then on.

    A customer is a name without regard to case and outer spaces; orders without
    a name are left out. Months without buyers have a row too, up to the last
    month with an order.
    """
    month = F.trunc(utc_date(F.col("created_at")), "month")
    bought = completed_orders(orders).select(F.lower(F.trim("customer_name")).alias("customer"), month.alias("month")).where(
        "customer <> ''").distinct()
    # One row per month and cohort from here on.
    active = bought.join(bought.groupBy("customer").agg(F.min("month").alias("cohort_month")), "customer").groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    last = active.withColumn("last", F.max("month").over(Window.partitionBy()))
    cohorts = last.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"), "last")
    months = F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = cohorts.select("cohort_month", months, "customers")
    bought_again = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "customers", bought_again.alias("active"), (bought_again / F.col("customers")).alias("retention"))


def sales_facts(orders: DataFrame, items: DataFrame, product_periods: DataFrame) -> DataFrame:
    """Every current item with its order, its product as it was at the sale, and the discount given.

    ``product_periods`` are the validity periods of ``versions.product_periods``.
    An item meets only the periods of its own product, in which repeated and
    unchanged versions are already merged; adaptive execution splits the items
    of a best-seller.
    """
    header = orders.select(F.col("id").alias("order_id"), "customer_name", "status",
                           utc_date(F.col("created_at")).alias("order_date"))
    periods = product_periods.select(F.col("id").alias("_product"), F.col("name").alias("product_name"),
                                     F.col("price").alias("list_price"), "valid_from", "valid_to")
    at_sale = ((F.col("product_id") == F.col("_product")) & (F.col("created_at") >= F.col("valid_from"))
               & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    revenue = line_revenue(F.col("price"), F.col("quantity"))
    return items.join(header, "order_id").join(periods, at_sale, "left").select(
        "id", "order_id", "product_id", "quantity", "price", "cost_price", "customer_name", "status",
        "order_date", "product_name", "list_price", revenue.cast(MONEY).alias("revenue"),
        (revenue - line_cost(F.col("cost_price"), F.col("quantity"))).cast(MONEY).alias("profit"),
        ((F.col("list_price") - F.col("price")) * F.col("quantity")).cast(MONEY).alias("discount"))


def summary_findings(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare a stored daily summary with the expected figures, one row per date of either.

    ``finding`` is 'missing', 'extra' (no sales on that date), 'repeated', 'stale' or 'ok'.
    """
    figures = SALES_COLUMNS[1:]
    rows = stored.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    right = expected.select("date", F.struct(*figures).alias("_expected"))
    matches = F.struct(*figures).eqNullSafe(F.col("_expected"))
    per_day = rows.join(right, "date", "full").groupBy("date").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum(F.when(matches, F.col("_rows"))), F.lit(0)).alias("matching_rows"),
        F.max("_expected.total_revenue").alias("expected_revenue"),
        F.max(F.col("_expected").isNotNull()).alias("_sold"))
    finding = (F.when(F.col("stored_rows") == 0, "missing").when(~F.col("_sold"), "extra")
               .when(F.col("stored_rows") > 1, "repeated").when(F.col("matching_rows") == 0, "stale")
               .otherwise("ok"))
    return per_day.select("date", "stored_rows", "matching_rows", "expected_revenue", finding.alias("finding"))
