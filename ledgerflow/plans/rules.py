"""Rule checks and delete handling over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import rules as ops
from ledgerflow.operators.versions import (latest_items, latest_items_checked,
                                           latest_orders_checked, latest_products_checked)
from ledgerflow.sources.tables import read_table


def check_order_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders breaking the order table's rules (name, status, money, ambiguous versions)."""
    return ops.order_violations(latest_orders_checked(read_table(spark, tables_dir, "order_versions")))


def check_item_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items breaking the item table's rules (quantity, money, ambiguous versions)."""
    return ops.item_violations(latest_items_checked(read_table(spark, tables_dir, "item_versions")))


def check_product_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products breaking the product table's rules (name, money, ambiguous versions)."""
    return ops.product_violations(
        latest_products_checked(read_table(spark, tables_dir, "product_versions")))


def find_orphan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose order or product has no stored row, as the foreign keys require."""
    versions = read_table(spark, tables_dir, "item_versions")
    return ops.orphan_items(latest_items(versions), versions, read_table(spark, tables_dir, "order_versions"),
                            read_table(spark, tables_dir, "product_versions"))


def cascade_delete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items removed together with the requested (existing) orders."""
    deleted = ops.deleted_orders(read_table(spark, tables_dir, "delete_requests"),
                                 read_table(spark, tables_dir, "order_versions"))
    touched = ops.versions_of_items_in(read_table(spark, tables_dir, "item_versions"), deleted)
    return ops.cascade_items(latest_items(touched), deleted)


def restrict_delete_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested product: exists, items still using it, blocked, allowed."""
    items = latest_items(read_table(spark, tables_dir, "item_versions"))
    return ops.product_delete_decisions(read_table(spark, tables_dir, "delete_requests"),
                                        read_table(spark, tables_dir, "product_versions"), items)
