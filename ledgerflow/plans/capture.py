"""Capturing stored tables as change events: snapshots and snapshot diffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_instant
from ledgerflow.operators import catalog
from ledgerflow.operators.versions import (ITEM_TIE_BREAK, VERSION_ORDER, latest_products,
                                           snapshots_at)
from ledgerflow.sources.tables import read_table

DEFAULT_FEED_SPAN = dt.timedelta(days=7)


def cdc_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current product as a snapshot-read change event (op 'r', after image only)."""
    return catalog.snapshot_events(latest_products(read_table(spark, tables_dir, "product_versions")))


def latest_update_micros(df: DataFrame) -> int | None:
    """Newest ``updated_at`` as epoch microseconds (one scalar aggregate)."""
    row = df.agg(F.max(F.unix_micros("updated_at")).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else None


def cdc_change_feed(spark: SparkSession, tables_dir: str, t1: dt.datetime | str | None = None,
                    t2: dt.datetime | str | None = None) -> DataFrame:
    """Net changes of the item table between snapshots at ``t1`` and ``t2``.

    By default ``t2`` is the newest stored change and ``t1`` one week before it,
    i.e. the last week's net changes.
    """
    versions = read_table(spark, tables_dir, "item_versions")
    if t2 is None:
        newest = latest_update_micros(versions) or 0
        t2_col = F.timestamp_micros(F.lit(newest))
        default_t1 = F.timestamp_micros(F.lit(newest - int(DEFAULT_FEED_SPAN.total_seconds() * 1e6)))
    else:
        t2_col = as_instant(t2)
        default_t1 = t2_col - F.expr("INTERVAL 7 DAYS")
    t1_col = as_instant(t1) if t1 is not None else default_t1
    order = VERSION_ORDER + ITEM_TIE_BREAK
    return catalog.change_feed(snapshots_at(versions, order, t1_col, t2_col))
