"""Table maintenance jobs: migrations and the scheduled daily summary refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, as_instant
from ledgerflow.operators import catalog
from ledgerflow.operators import sales as sales_ops
from ledgerflow.plans.sales import reporting_state
from ledgerflow.plans.topics import max_id
from ledgerflow.schemas import DAILY_SALES
from ledgerflow.session import run_folder
from ledgerflow.sinks.prune import prune_versions
from ledgerflow.sources.tables import read_table

DEFAULT_MIGRATIONS = ["initial_setup"]


def migrations_after_insert(spark: SparkSession, existing: DataFrame, names: list[str],
                            now: dt.datetime | str | None = None) -> DataFrame:
    """``existing`` plus one row per listed name not yet recorded exactly."""
    listed = spark.createDataFrame([(n, i) for i, n in enumerate(names)],
                                   "migration_name string, pos int")
    fresh = catalog.new_migrations(existing, listed, max_id(existing), as_instant(now))
    return existing.unionByName(fresh)


def record_migrations(spark: SparkSession, tables_dir: str, names: list[str] | None = None,
                      now: dt.datetime | str | None = None) -> DataFrame:
    """The migration table after recording ``names`` (default: the initial setup)."""
    existing = read_table(spark, tables_dir, "migration_history")
    return migrations_after_insert(spark, existing, DEFAULT_MIGRATIONS if names is None else names, now)


def prune_version_tables(spark: SparkSession, tables_dir: str, keep_days: int = 30) -> DataFrame:
    """What pruning keeps of every order and item; the new tables go to a fresh folder of this run."""
    return prune_versions(spark, tables_dir, run_folder(spark, "pruned"), keep_days)


def refreshed_summary(stored: DataFrame, computed: DataFrame, start_day: dt.date,
                      skip_if_empty: bool = True) -> DataFrame:
    """The summary with every row dated on or after ``start_day`` replaced by
    ``computed``. With ``skip_if_empty`` an empty result leaves it untouched."""
    if skip_if_empty and computed.isEmpty():
        return stored
    keep = stored.filter(F.col("date") < F.lit(start_day))
    return keep.unionByName(computed.select(*DAILY_SALES.fieldNames()))


def daily_sales_refresh(spark: SparkSession, tables_dir: str,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """The daily summary after recomputing the range from ``as_of - 1`` day.

    ``as_of`` defaults to the current UTC date. The result is what the
    scheduled job writes; see ``sinks.summary.refresh_daily_sales`` for the
    writing step.
    """
    day = as_date(as_of)
    orders, items = reporting_state(spark, tables_dir, day, 1)
    computed = sales_ops.daily_sales(orders, items, day, 1)
    stored = read_table(spark, tables_dir, "daily_sales_stats")
    return refreshed_summary(stored, computed, day - dt.timedelta(days=1))

