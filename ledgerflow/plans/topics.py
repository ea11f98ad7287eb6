"""Batch jobs over the landed change topics (``cdc_messages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import json_fields as J
from ledgerflow.functions.dates import as_instant
from ledgerflow.operators import catalog
from ledgerflow.operators import changes as ch
from ledgerflow.operators.versions import latest_products
from ledgerflow.schemas import ITEM_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from ledgerflow.sources.tables import read_table, spread

# Tables captured by default, as db.table, and the prefix of their topics.
DEFAULT_ALLOW = ["shop.products", "shop.orders", "shop.order_items"]
DEFAULT_PREFIX = "shop"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed change records of all topics, spread over the cores when the
    scan yields fewer splits (decoding is CPU-bound and comes before any shuffle)."""
    return spread(read_table(spark, tables_dir, "cdc_messages"))


def accepted_records(spark: SparkSession, tables_dir: str, entity: str,
                     distinct: bool = False) -> DataFrame:
    """Accepted, decoded records of one topic (copies kept unless ``distinct``)."""
    recs = ch.topic_records(messages(spark, tables_dir), entity)
    recs = ch.distinct_records(recs) if distinct else recs
    return ch.accepted(ch.decode(recs, entity))


def dead_letter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct change record ingestion rejects, with the first failing reason."""
    return ch.dead_letters(messages(spark, tables_dir))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per topic, reason and arrival day, for monitoring ingestion."""
    return ch.dead_letter_counts(ch.dead_letters_with_arrival(messages(spark, tables_dir)))


def current_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item table rebuilt from its topic: latest accepted change per id, deletes removed."""
    return ch.latest_changes(accepted_records(spark, tables_dir, "order_items"), ITEM_FIELDS)


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order table rebuilt from its topic: latest accepted change per id, deletes removed."""
    return ch.latest_changes(accepted_records(spark, tables_dir, "orders"), ORDER_FIELDS)


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product catalog rebuilt from its topic, snapshot reads included."""
    return ch.latest_changes(accepted_records(spark, tables_dir, "products"), PRODUCT_FIELDS)


def normalize_change_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time field of each record: the text as sent and the UTC instant it denotes."""
    return ch.change_times(messages(spark, tables_dir))


def apply_item_defaults(spark: SparkSession, tables_dir: str,
                        now: dt.datetime | str | None = None) -> DataFrame:
    """Item records with the operational defaults filled in (quantity 1, times now)."""
    recs = ch.topic_records(messages(spark, tables_dir), "order_items")
    ok = ch.accepted(ch.decode(recs, "order_items", item_defaults=as_instant(now)))
    ok = ok.filter(~F.coalesce(F.col("op") == F.lit("d"), F.lit(False)))
    # Copies decode to identical rows; removing them here shuffles typed rows, not payloads.
    return ok.select(*ITEM_FIELDS, "kafka_partition", "kafka_offset").distinct()


def cdc_route_tables(spark: SparkSession, tables_dir: str, allow: list[str] | None = None,
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Envelopes of allow-listed tables, each routed to ``prefix.db.table``."""
    allow = DEFAULT_ALLOW if allow is None else list(allow)
    recs = ch.with_image(messages(spark, tables_dir))
    v = F.col("_v")
    db, table = J.text(v, "$.source.db"), J.text(v, "$.source.table")
    source_is_object = F.coalesce(F.startswith(J.kind(v, "$.source"), F.lit("OBJECT")), F.lit(False))
    routed = recs.filter(F.col("_env") & F.col("_object") & source_is_object
                         & F.concat_ws(".", db, table).isin(allow))
    return routed.select(F.concat_ws(".", F.lit(prefix), db, table).alias("route_topic"),
                         table.alias("source_table"), F.col("op"),
                         "kafka_partition", "kafka_offset", "topic").distinct()


def product_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted update record per product id."""
    ok = accepted_records(spark, tables_dir, "products").filter(F.col("op") == F.lit("u"))
    return ch.latest_changes(ok, PRODUCT_FIELDS)


def apply_product_updates(spark: SparkSession, tables_dir: str,
                          now: dt.datetime | str | None = None) -> DataFrame:
    """Current products after applying their latest update where values really change."""
    current = latest_products(read_table(spark, tables_dir, "product_versions"))
    return catalog.apply_product_updates(current, product_updates(spark, tables_dir),
                                         as_instant(now))


def max_id(df: DataFrame) -> int:
    """Largest stored id (0 for an empty table); one scalar aggregate."""
    row = df.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate ids for newly created products, above every stored id, in arrival order."""
    created = accepted_records(spark, tables_dir, "products").filter(F.col("op") == F.lit("c"))
    first = ch.first_changes(created, PRODUCT_FIELDS)
    return catalog.assign_ids(first, max_id(read_table(spark, tables_dir, "product_versions")))


def insert_if_absent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming product rows whose id is not stored yet (first record per id)."""
    ok = accepted_records(spark, tables_dir, "products").filter(F.col("op").isin("r", "c"))
    incoming = ch.first_changes(ok, PRODUCT_FIELDS).select(*PRODUCT_FIELDS)
    return catalog.insert_if_absent(incoming, read_table(spark, tables_dir, "product_versions"))


def cdc_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change events in log order, numbered per table."""
    from pyspark.sql import Window
    hist = read_table(spark, tables_dir, "schema_history").dropDuplicates(["kafka_offset"])
    v = F.col("_v")
    rows = J.with_parsed(hist, "payload", "_v").select(
        "kafka_offset",
        J.text(v, "$.source.table").alias("table_name"),
        J.text(v, "$.ddl").alias("ddl"),
        J.text(v, "$.source.file").alias("log_file"),
        F.try_variant_get(v, "$.source.pos", "bigint").alias("log_pos"),
        F.timestamp_millis(F.try_variant_get(v, "$.ts_ms", "bigint")).alias("event_ts"))
    per_table = Window.partitionBy("table_name").orderBy("log_file", "log_pos")
    return rows.withColumn(
        "version", F.when(F.col("table_name").isNotNull(), F.rank().over(per_table)).cast("int"))


def daily_sales_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales over order and item state rebuilt from their topics, all
    history: the batch counterpart of the streaming daily summary, for
    reconciling the stream with a rerun."""
    from ledgerflow.operators import sales as sales_ops
    return sales_ops.daily_sales(current_orders(spark, tables_dir), current_order_items(spark, tables_dir),
                                 None, None)
