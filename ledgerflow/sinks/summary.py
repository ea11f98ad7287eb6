"""The scheduled daily summary refresh: recompute recent days, replace that range.

The whole recomputed range is replaced, so a rerun never leaves repeated rows
behind and days that lost all their sales disappear; an empty result leaves
the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import as_date
from ledgerflow.operators import sales as sales_ops
from ledgerflow.plans.maintenance import refreshed_summary
from ledgerflow.plans.sales import reporting_state, sales_fact_table
from ledgerflow.sinks import versioned

SUMMARY_DDL = ("date date, total_orders long, total_items_sold long, total_revenue decimal(15,2), "
               "total_cost decimal(15,2), total_profit decimal(15,2), average_order_value decimal(15,2)")


def refresh_daily_sales(spark: SparkSession, tables_dir: str, summary_root: str,
                        as_of: dt.date | str | None = None, lookback_days: int = 1,
                        skip_if_empty: bool = True) -> DataFrame:
    """Recompute days from ``as_of - lookback_days`` on and store the summary.

    Reads the stored order and item tables, reduces them to current state,
    and commits a new summary version unless nothing was computed and
    ``skip_if_empty`` holds. A summary store without versions starts from the
    tables folder's ``daily_sales_stats``. Safe to rerun or retry for any ``as_of``.
    """
    day = as_date(as_of)
    orders, items = reporting_state(spark, tables_dir, day, lookback_days)
    computed = sales_ops.daily_sales(orders, items, day, lookback_days).persist()
    try:
        if versioned.last_version(spark, summary_root) is None:
            stored = _stored_summary(spark, tables_dir)
        else:
            stored = versioned.read_current(spark, summary_root, SUMMARY_DDL)
        if skip_if_empty and computed.isEmpty():
            return stored
        result = refreshed_summary(stored, computed, day - dt.timedelta(days=lookback_days),
                                   skip_if_empty=False)
        version = versioned.write_version(result, summary_root)
        return spark.read.schema(SUMMARY_DDL).parquet(f"{summary_root}/v={version}")
    finally:
        computed.unpersist()


def _stored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.sources.tables import read_if_written, table_path
    stored = read_if_written(spark, table_path(tables_dir, "daily_sales_stats"))
    return spark.createDataFrame([], SUMMARY_DDL) if stored is None else stored


def seed_summary(spark: SparkSession, tables_dir: str, summary_root: str) -> None:
    """Start a summary store from the stored ``daily_sales_stats`` table."""
    from ledgerflow.sources.tables import read_table
    versioned.write_version(read_table(spark, tables_dir, "daily_sales_stats"), summary_root)


def refresh_sales_facts(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Store the wide sales table under ``root`` in place of its earlier content and return it."""
    version = versioned.write_version(sales_fact_table(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/v={version}")
