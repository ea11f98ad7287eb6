"""The operational tables' rules, checked as set-based jobs over current state.

Primary keys, NOT NULL, ENUM, VARCHAR(255) and DECIMAL(10,2) limits become
per-row violation lists; foreign keys become anti/semi joins; delete cascades
and restrictions become joins of the delete requests against current items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import salted_join


# Values the order status ENUM accepts, exactly (case and spaces matter).
ORDER_STATUSES = ["pending", "completed", "canceled"]
# VARCHAR(255) limit, in characters.
MAX_NAME_CHARS = 255
# DECIMAL(10,2) holds absolute values below 10^8.
MONEY_LIMIT = 100000000
# INT upper bound for quantities.
MAX_QUANTITY = 2147483647


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, ascending and each once."""
    return F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))))


def _money_out_of_range(c: str) -> Column:
    return F.coalesce(F.abs(F.col(c)) >= F.lit(MONEY_LIMIT), F.lit(False))


def _broken(df: DataFrame, rules: list[tuple[str, Column]], cols: list[str]) -> DataFrame:
    out = df.withColumn("violations", violations(rules))
    return out.filter(F.size("violations") > 0).select(*cols, "violations")


def order_violations(df: DataFrame) -> DataFrame:
    """Broken rules per current row; ``df`` carries ``_ambiguous`` from
    ``latest_with_ambiguity``."""
    rules = [
        ("null_customer_name", F.col("customer_name").isNull()),
        ("long_customer_name", F.coalesce(F.char_length("customer_name") > MAX_NAME_CHARS, F.lit(False))),
        ("bad_status", ~F.coalesce(F.col("status").isin(ORDER_STATUSES), F.lit(False))),
        ("amount_out_of_range", _money_out_of_range("total_amount")),
        ("ambiguous_version", F.col("_ambiguous")),
    ]
    return _broken(df, rules, ["id", "customer_name", "status", "total_amount"])


def item_violations(df: DataFrame) -> DataFrame:
    """Broken rules per current row; ``df`` carries ``_ambiguous`` from
    ``latest_with_ambiguity``."""
    rules = [
        ("bad_quantity", F.coalesce((F.col("quantity") < 0) | (F.col("quantity") > MAX_QUANTITY),
                                    F.lit(False))),
        ("price_out_of_range", _money_out_of_range("price")),
        ("cost_out_of_range", _money_out_of_range("cost_price")),
        ("ambiguous_version", F.col("_ambiguous")),
    ]
    return _broken(df, rules, ["id", "quantity", "price", "cost_price"])


def product_violations(df: DataFrame) -> DataFrame:
    """Broken rules per current row; ``df`` carries ``_ambiguous`` from
    ``latest_with_ambiguity``."""
    rules = [
        ("null_name", F.col("name").isNull()),
        ("long_name", F.coalesce(F.char_length("name") > MAX_NAME_CHARS, F.lit(False))),
        ("price_out_of_range", _money_out_of_range("price")),
        ("cost_out_of_range", _money_out_of_range("cost_price")),
        ("ambiguous_version", F.col("_ambiguous")),
    ]
    return _broken(df, rules, ["id", "name", "price", "cost_price"])


def known_ids(versions: DataFrame, alias: str) -> DataFrame:
    """Distinct ids of a version table; any stored version counts as existing."""
    return versions.select(F.col("id").alias(alias)).distinct()


def missing_parents(item_versions: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Distinct values of ``on`` that any item version names and no parent row has."""
    return item_versions.select(on).distinct().join(known_ids(parents, on), on, "left_anti")


def orphan_items(current_items: DataFrame, item_versions: DataFrame, order_versions: DataFrame,
                 product_versions: DataFrame) -> DataFrame:
    """Current items whose order or product has no stored row; a null reference has none.

    The missing ids are found first, from distinct ids only. They are few, so
    the items meet a small table and a best-selling product needs no care.
    """
    items = current_items.select("id", "order_id", "product_id")
    for on, parents, flag in (("order_id", order_versions, "missing_order"),
                              ("product_id", product_versions, "missing_product")):
        missing = missing_parents(item_versions, parents, on).withColumn("_missing", F.lit(True))
        items = items.join(missing, on, "left").withColumn(
            flag, F.col(on).isNull() | F.col("_missing").isNotNull()).drop("_missing")
    return items.filter(F.col("missing_order") | F.col("missing_product")).select(
        "id", "order_id", "product_id", "missing_order", "missing_product")


def deleted_orders(delete_requests: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Distinct requested order ids that exist in the stored orders."""
    asked = delete_requests.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    return asked.join(known_ids(order_versions, "order_id"), "order_id", "left_semi")


def versions_of_items_in(item_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """All versions of the items that ever named one of ``orders``."""
    ids = item_versions.select("id", "order_id").join(orders, "order_id", "left_semi").select("id").distinct()
    return item_versions.join(ids, "id", "left_semi")


def cascade_items(current_items: DataFrame, deleted: DataFrame) -> DataFrame:
    """Current items whose order is deleted (they go with it)."""
    return current_items.select("id", "order_id").join(deleted, "order_id", "left_semi").select("id", "order_id")


def without_keys(df: DataFrame, keys: DataFrame, on: str, salt_from: str = "id",
                 hot: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not among ``keys`` (anti join, hot keys salted)."""
    return salted_join(df, keys.select(on).distinct(), on, "left_anti", salt_from, hot)


def product_delete_decisions(delete_requests: DataFrame, product_versions: DataFrame,
                             current_items: DataFrame) -> DataFrame:
    """Per requested product: does it exist, how many current items use it, and
    may it be deleted (exists and unused)."""
    asked = delete_requests.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    exists = known_ids(product_versions, "product_id").withColumn("_exists", F.lit(True))
    uses = current_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_uses"))
    decided = asked.join(exists, "product_id", "left").join(uses, "product_id", "left")
    refs = F.coalesce(F.col("_uses"), F.lit(0)).cast("long")
    ex = F.coalesce(F.col("_exists"), F.lit(False))
    return decided.select(
        "product_id", ex.alias("exists"), refs.alias("referencing_items"),
        (refs > 0).alias("blocked"), (ex & (refs == 0)).alias("allowed"))
