"""Current-state and point-in-time views of the stored version tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import as_instant
from ledgerflow.operators import versions as ops
from ledgerflow.sources.tables import read_table


def latest_item_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every stored item."""
    return ops.latest_items(read_table(spark, tables_dir, "item_versions"))


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every stored order."""
    return ops.latest_orders(read_table(spark, tables_dir, "order_versions"))


def latest_product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every stored product."""
    return ops.latest_products(read_table(spark, tables_dir, "product_versions"))


def order_items_as_of(spark: SparkSession, tables_dir: str,
                      at: dt.datetime | str | None = None) -> DataFrame:
    """The item table as it stood at ``at`` (default: now, i.e. every version)."""
    versions = read_table(spark, tables_dir, "item_versions")
    return ops.latest_items(ops.versions_as_of(versions, as_instant(at)))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name, description, price and cost each product had, and from when to when."""
    return ops.product_periods(read_table(spark, tables_dir, "product_versions"))
