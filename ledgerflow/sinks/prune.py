"""Dropping stored versions that no longer show any state of recent days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.versions import ITEM_TIE_BREAK, ORDER_TIE_BREAK, VERSION_ORDER, needed_versions
from ledgerflow.sources.tables import read_table, table_path

TIE_BREAKS = {"order_versions": ORDER_TIE_BREAK, "item_versions": ITEM_TIE_BREAK}


def prune_versions(spark: SparkSession, tables_dir: str, out_dir: str, keep_days: int = 30) -> DataFrame:
    """Write the order and item tables anew under ``out_dir``, without versions that no state of the last days shows.

    The days count back from the newest version in both tables. Returns per
    table and id how many rows were stored and kept, and the oldest kept one.
    """
    stored = {name: read_table(spark, tables_dir, name) for name in TIE_BREAKS}
    newest = max((t for v in stored.values() if (t := v.agg(F.max(F.unix_micros("updated_at"))).first()[0]) is not None), default=0)
    cutoff = F.timestamp_micros(F.lit(newest)) - F.make_dt_interval(days=F.lit(keep_days))
    reports = []
    for name, versions in stored.items():
        needed = needed_versions(versions, VERSION_ORDER + TIE_BREAKS[name], cutoff)
        needed.drop("_stored").sortWithinPartitions("id").write.mode("errorifexists").parquet(table_path(out_dir, name))
        reports.append(needed.groupBy("id").agg(
            F.sum("_stored").alias("stored_rows"), F.count(F.lit(1)).alias("kept_rows"), F.min("updated_at").alias("oldest_kept"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
