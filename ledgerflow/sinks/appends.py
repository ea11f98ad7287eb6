"""Appending new rows to stored tables without repeating what is there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import catalog
from ledgerflow.plans.maintenance import DEFAULT_MIGRATIONS
from ledgerflow.plans.topics import max_id
from ledgerflow.functions.dates import as_instant
from ledgerflow.session import checkpoint_root


def append_migrations(spark: SparkSession, table_path: str, names: list[str] | None = None,
                      now: dt.datetime | str | None = None) -> DataFrame:
    """Append one row per listed name not recorded yet; returns the appended rows.

    A second run with the same names appends nothing.
    """
    checkpoint_root(spark)
    existing = spark.read.parquet(table_path)
    listed = spark.createDataFrame([(n, i) for i, n in enumerate(DEFAULT_MIGRATIONS if names is None else names)],
                                   "migration_name string, pos int")
    # Materialised before the append, so the rows never re-derive from the grown table.
    fresh = catalog.new_migrations(existing, listed, max_id(existing), as_instant(now)).checkpoint(eager=True)
    fresh.write.mode("append").parquet(table_path)
    return fresh


def append_absent(spark: SparkSession, incoming: DataFrame, table_path: str, key: str = "id") -> DataFrame:
    """Append rows of ``incoming`` whose key the table does not hold yet."""
    checkpoint_root(spark)
    existing = spark.read.parquet(table_path).select(key)
    fresh = incoming.join(existing.distinct(), key, "left_anti").checkpoint(eager=True)
    fresh.sortWithinPartitions(key).write.mode("append").parquet(table_path)
    return fresh
