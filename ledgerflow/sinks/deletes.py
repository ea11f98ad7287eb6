"""Applying delete requests to current state, with the foreign-key rules.

Deleting an order deletes its items (cascade); a product still used by a
current item cannot be deleted (restrict). Both are joins of the requests
against current state. ``delete_requested`` applies them to stored state, whose
items lie with their order, so that only the touched buckets are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import rules
from ledgerflow.operators.versions import latest_items, latest_orders, latest_products
from ledgerflow.schemas import TABLE_SCHEMAS
from ledgerflow.session import checkpoint_root
from ledgerflow.sinks.buckets import StateTable
from ledgerflow.sources.tables import read_table

LATEST = {"order_versions": latest_orders, "item_versions": latest_items, "product_versions": latest_products}


def shop_state(root: str, span: int = 1 << 16) -> dict[str, StateTable]:
    """The stored current orders, items and products under ``root``."""
    return {table: StateTable(f"{root}/{table}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[table]),
                              "order_id" if table == "item_versions" else "id", span) for table in LATEST}


def store_state(spark: SparkSession, tables_dir: str, state: dict[str, StateTable]) -> None:
    """Store the current rows of the version tables."""
    for name, table in state.items():
        rows = LATEST[name](read_table(spark, tables_dir, name))
        table.replace(rows, table.touched(rows), table.last_batch(spark) + 1)


def delete_requested(spark: SparkSession, requests: DataFrame, state: dict[str, StateTable]) -> DataFrame:
    """Apply delete requests to the stored state and return the decision on every requested product.

    Orders go with their items first; a product goes unless a remaining item
    uses it. Running the same requests again changes nothing.
    """
    orders, items, products = (state[t] for t in ("order_versions", "item_versions", "product_versions"))
    gone = requests.where("order_id IS NOT NULL").select("order_id").distinct()
    items.delete(gone)
    orders.delete(gone, "order_id")
    asked = requests.where("product_id IS NOT NULL")
    stored = products.read(spark, products.touched(asked, "product_id"))
    checkpoint_root(spark)
    decisions = rules.product_delete_decisions(asked, stored, items.read(spark)).checkpoint()
    products.delete(decisions.where("allowed"), "product_id")
    return decisions


def apply_order_deletes(orders: DataFrame, items: DataFrame, delete_requests: DataFrame,
                        order_versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders, items) after the requested orders and their items are removed."""
    deleted = rules.deleted_orders(delete_requests, order_versions)
    remaining_orders = rules.without_keys(orders, deleted.withColumnRenamed("order_id", "id"), "id")
    remaining_items = rules.without_keys(items, deleted, "order_id")
    return remaining_orders, remaining_items


def apply_product_deletes(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """Products after removing only the allowed deletions."""
    allowed = decisions.filter(F.col("allowed")).select(F.col("product_id").alias("id"))
    return rules.without_keys(products, allowed, "id")
