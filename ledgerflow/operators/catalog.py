"""Catalog maintenance: updates, new ids, insert-if-absent, migrations, snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sequence import number_rows

PRODUCT_VALUES = ["name", "description", "price", "cost_price"]


def apply_product_updates(current: DataFrame, updates: DataFrame, now: Column) -> DataFrame:
    """Apply the latest update per id to the current products.

    ``updates`` holds one decoded update record per id. A row changes only when
    a business value differs (a NULL description counts as ''); it then takes
    the update's values, keeps its ``created_at`` and gets ``updated_at = now``.
    """
    cur = current.withColumn("description", F.coalesce(F.col("description"), F.lit("")))
    upd = updates.select("id", *[F.col(c).alias(f"_u_{c}") for c in PRODUCT_VALUES],
                         F.lit(True).alias("_has_update"))
    joined = cur.join(upd, "id", "left")
    has = F.coalesce(F.col("_has_update"), F.lit(False))
    differs = F.lit(False)
    for c in PRODUCT_VALUES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_u_{c}"))
    changed = F.coalesce(has & differs, F.lit(False))
    pick = {c: F.when(changed, F.col(f"_u_{c}")).otherwise(F.col(c)) for c in PRODUCT_VALUES}
    return joined.select(
        "id", *[pick[c].alias(c) for c in PRODUCT_VALUES], "created_at",
        F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
        changed.alias("changed"))


def assign_ids(new_rows: DataFrame, max_existing: int) -> DataFrame:
    """Number new rows above ``max_existing`` by arrival (kafka_ts, partition, offset)."""
    order = [F.col("kafka_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
    ranked = number_rows(new_rows, order, name="_rank")
    return ranked.select((F.lit(max_existing) + F.col("_rank")).cast("long").alias("new_id"),
                         F.col("id").alias("source_id"), "name", "kafka_partition", "kafka_offset")


def insert_if_absent(incoming: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Incoming rows whose id is not stored yet (anti join on id)."""
    return incoming.join(existing_ids.select("id").distinct(), "id", "left_anti")


def new_migrations(existing: DataFrame, names: DataFrame, max_id: int, now: Column) -> DataFrame:
    """Rows for the listed names that match no existing name exactly.

    ``names`` has ``migration_name`` and its list position ``pos``; the first
    occurrence of a name wins and new ids follow list order above ``max_id``.
    """
    first = names.groupBy("migration_name").agg(F.min("pos").alias("pos"))
    fresh = first.join(existing.select("migration_name").distinct(), "migration_name", "left_anti")
    ranked = number_rows(fresh, [F.col("pos")], name="_rank")
    return ranked.select((F.lit(max_id) + F.col("_rank")).cast("long").alias("id"),
                         "migration_name", now.alias("applied_at"))


def snapshot_events(current_products: DataFrame) -> DataFrame:
    """Each current product as a snapshot-read change event (no before image)."""
    after = F.struct(
        "name", F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "price", "cost_price", "created_at", "updated_at")
    return current_products.select(F.lit("products").alias("table_name"), "id",
                                   F.lit("r").alias("op"), after.alias("after"))


ITEM_IMAGE = ["order_id", "product_id", "quantity", "price", "cost_price", "created_at", "updated_at"]


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Net insert/update/delete events that turn the ``old`` snapshot into ``new``.

    ``snapshots`` holds per id the ``old`` and ``new`` rows (NULL when absent),
    as ``versions.snapshots_at`` computes them in a single aggregation.
    """
    def image(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*[F.col(f"{name}.{c}").alias(c) for c in ITEM_IMAGE]))

    both = snapshots.select("id", image("old").alias("before"), image("new").alias("after"))
    op = (F.when(F.col("before").isNull() & F.col("after").isNull(), F.lit(None).cast("string"))
          .when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    return both.select("id", op.alias("op"), "before", "after").filter(F.col("op").isNotNull())
