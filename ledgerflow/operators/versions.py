"""Reduce append-only version tables to one current row per key.

Stored tables keep every version of a row. The current version is the row
with the latest ``updated_at``, then the latest ``kafka_timestamp``; the
remaining columns break exact ties in a fixed order so the choice never
depends on partitioning. The reduction is one hash-partitioned aggregation on
the key: ``max`` over a struct whose leading fields are the ordering columns,
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order after updated_at and kafka_timestamp, per stored table.
ITEM_TIE_BREAK = ["quantity", "price", "cost_price", "order_id", "product_id", "created_at"]
ORDER_TIE_BREAK = ["status", "total_amount", "customer_name", "created_at"]
PRODUCT_TIE_BREAK = ["price", "cost_price", "name", "description", "created_at"]

VERSION_ORDER = ["updated_at", "kafka_timestamp"]


def latest_by(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep, per ``key``, the row that is greatest in ``order`` (NULL lowest).

    Every column of the chosen row is returned unchanged, in the input order.
    """
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    ranked = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    picked = {c: F.col(f"_best.o{order.index(c)}") if c in order else F.col(f"_best.{c}")
              for c in cols if c != key}
    return best.select(*[F.col(key) if c == key else picked[c].alias(c) for c in cols])


def needed_versions(versions: DataFrame, order: list[str], cutoff: Column) -> DataFrame:
    """The versions that are current at some instant from ``cutoff`` on, each with how many rows it stands for in ``_stored``.

    All versions up to the cutoff compete for one place, later ones only with
    those of the same instant: one aggregation finds them all.
    """
    rest = [c for c in versions.columns if c not in ("id", *order)]
    best = versions.groupBy("id", F.greatest("updated_at", cutoff).alias("_from")).agg(
        F.max(F.struct(*order, *rest)).alias("_best"), F.count(F.lit(1)).alias("_stored"))
    return best.select("id", "_best.*", "_stored").select(*versions.columns, "_stored")


def latest_items(item_versions: DataFrame) -> DataFrame:
    """Current version per item id."""
    return latest_by(item_versions, "id", VERSION_ORDER + ITEM_TIE_BREAK)


def latest_orders(order_versions: DataFrame) -> DataFrame:
    """Current version per order id."""
    return latest_by(order_versions, "id", VERSION_ORDER + ORDER_TIE_BREAK)


def latest_products(product_versions: DataFrame) -> DataFrame:
    """Current version per product id."""
    return latest_by(product_versions, "id", VERSION_ORDER + PRODUCT_TIE_BREAK)


def versions_as_of(versions: DataFrame, at: Column) -> DataFrame:
    """Only the versions written at or before ``at`` (by ``updated_at``)."""
    return versions.filter(F.col("updated_at") <= at)


def latest_with_ambiguity(versions: DataFrame, order: list[str], key: str = "id") -> DataFrame:
    """Current version per key plus ``_ambiguous``: whether two or more different
    rows share the key's latest (updated_at, kafka_timestamp).

    One shuffle: the versions are hash-partitioned on the key once, and the
    de-duplication, the per-stamp aggregation and the per-key choice all reuse
    that partitioning.
    """
    cols = versions.columns
    stamp = order[:2]
    tie = order[2:]
    rest = [c for c in cols if c != key and c not in order]
    rows = versions.repartition(key).distinct()
    per_stamp = rows.groupBy(key, *stamp).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate(tie)],
                       *[F.col(c) for c in rest])).alias("_row"))
    best = per_stamp.groupBy(key).agg(F.max_by(
        F.struct(*[F.col(c) for c in stamp], "_n", "_row"),
        F.struct(*[F.col(c) for c in stamp])).alias("_b"))
    picked = {c: (F.col(f"_b.{c}") if c in stamp else
                  F.col(f"_b._row.t{tie.index(c)}") if c in tie else F.col(f"_b._row.{c}"))
              for c in cols if c != key}
    return best.select(*[F.col(key) if c == key else picked[c].alias(c) for c in cols],
                       (F.col("_b._n") >= 2).alias("_ambiguous"))


def latest_items_checked(item_versions: DataFrame) -> DataFrame:
    """Current item per id with its ambiguity flag, in one shuffle."""
    return latest_with_ambiguity(item_versions, VERSION_ORDER + ITEM_TIE_BREAK)


def latest_orders_checked(order_versions: DataFrame) -> DataFrame:
    """Current order per id with its ambiguity flag, in one shuffle."""
    return latest_with_ambiguity(order_versions, VERSION_ORDER + ORDER_TIE_BREAK)


def latest_products_checked(product_versions: DataFrame) -> DataFrame:
    """Current product per id with its ambiguity flag, in one shuffle."""
    return latest_with_ambiguity(product_versions, VERSION_ORDER + PRODUCT_TIE_BREAK)


def snapshots_at(versions: DataFrame, order: list[str], t1: Column, t2: Column,
                 key: str = "id") -> DataFrame:
    """Each key's current version as of ``t1`` and as of ``t2``, in one aggregation.

    Returns ``key``, ``old`` and ``new`` (structs of the remaining columns,
    NULL where the key had no version yet).
    """
    cols = [c for c in versions.columns if c != key]
    ranked = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in cols if c not in order])
    agg = versions.groupBy(key).agg(
        F.max(F.when(F.col("updated_at") <= t1, ranked)).alias("_old"),
        F.max(F.when(F.col("updated_at") <= t2, ranked)).alias("_new"))

    def unpack(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*[
            (F.col(f"{name}.o{order.index(c)}") if c in order else F.col(f"{name}.{c}")).alias(c)
            for c in cols]))

    return agg.select(key, unpack("_old").alias("old"), unpack("_new").alias("new"))


PRODUCT_VALUES = ["name", "description", "price", "cost_price"]


def product_periods(product_versions: DataFrame) -> DataFrame:
    """The periods in which each product's name, description, price and cost held.

    Of versions with the same ``updated_at`` the one counts that the
    current-version choice prefers. Consecutive versions with equal values form
    one period; the last period of a product has no end.
    """
    order = ["kafka_timestamp", *PRODUCT_TIE_BREAK]
    per_instant = product_versions.groupBy("id", "updated_at").agg(
        F.max(F.struct(*order)).alias("_best"))
    in_time = Window.partitionBy("id").orderBy("updated_at")
    values = F.struct(*[F.col(f"_best.{c}").alias(c) for c in PRODUCT_VALUES])
    starts = (per_instant.select("id", "updated_at", values.alias("_now"))
              .withColumn("_before", F.lag("_now").over(in_time))
              .filter(~F.col("_now").eqNullSafe(F.col("_before"))))
    return (starts.withColumn("valid_to", F.lead("updated_at").over(in_time))
            .select("id", "_now.*", F.col("updated_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
