"""Properties that tie the jobs together, checked on the odd tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import catalog
from ledgerflow.operators.versions import (ITEM_TIE_BREAK, VERSION_ORDER, latest_items,
                                           snapshots_at, versions_as_of)
from ledgerflow.plans import capture, rules, topics, versions
from ledgerflow.sinks import deletes
from ledgerflow.sources.tables import read_table


def test_applying_the_feed_to_the_old_snapshot_gives_the_new_one(spark, tables):
    d = tables["odd"]
    items = read_table(spark, d, "item_versions")
    t1, t2 = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 15)
    def lit(t):
        return F.lit(t).cast("timestamp")
    feed = catalog.change_feed(snapshots_at(items, VERSION_ORDER + ITEM_TIE_BREAK, lit(t1), lit(t2)))
    assert feed.count() > 0
    image = catalog.ITEM_IMAGE
    old = latest_items(versions_as_of(items, lit(t1))).select("id", *image)
    new = latest_items(versions_as_of(items, lit(t2))).select("id", *image)
    kept = old.join(feed.select("id"), "id", "left_anti")
    applied = feed.filter(F.col("op") != "d").select("id", *[F.col(f"after.{c}").alias(c) for c in image])
    assert sorted(map(tuple, kept.unionByName(applied).collect())) == sorted(map(tuple, new.collect()))


def test_snapshot_events_rebuild_current_products(spark, tables):
    d = tables["odd"]
    events = capture.cdc_snapshot(spark, d).select("id", "after.*")
    current = versions.latest_product_versions(spark, d).drop("kafka_timestamp").withColumn(
        "description", F.coalesce("description", F.lit("")))
    assert sorted(map(tuple, events.collect())) == sorted(map(tuple, current.collect()))


def test_new_ids_are_consecutive_and_above_stored(spark, tables):
    d = tables["odd"]
    top = read_table(spark, d, "product_versions").agg(F.max("id")).first()[0]
    ids = sorted(r.new_id for r in topics.assign_product_ids(spark, d).collect())
    assert ids == list(range(top + 1, top + 1 + len(ids))) and ids


def test_remaining_items_never_refer_to_deleted_orders(spark, tables):
    d = tables["odd"]
    orders = versions.latest_order_versions(spark, d)
    items = versions.latest_item_versions(spark, d)
    reqs = read_table(spark, d, "delete_requests")
    left_orders, left_items = deletes.apply_order_deletes(orders, items, reqs, read_table(spark, d, "order_versions"))
    deleted = rules.cascade_delete_orders(spark, d)
    assert left_items.join(deleted.select("order_id").distinct(), "order_id", "left_semi").count() == 0
    assert left_items.count() + deleted.count() == items.count()
    assert left_orders.join(deleted.select(F.col("order_id").alias("id")), "id", "left_semi").count() == 0


def test_items_as_of_after_everything_equals_latest(spark, tables):
    d = tables["odd"]
    late = versions.order_items_as_of(spark, d, at=dt.datetime(2100, 1, 1))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, versions.latest_item_versions(spark, d).collect()))
