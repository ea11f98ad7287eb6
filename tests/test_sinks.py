"""Writers: appends that never repeat rows, and the scheduled refresh entry point."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerflow.sinks import appends
from ledgerflow.plans import topics


def copy_table(spark, tables, name, folder):
    path = os.path.join(folder, name)
    spark.read.parquet(os.path.join(tables["odd"], f"{name}.parquet")).write.parquet(path)
    return path


def test_migrations_append_once(spark, tables):
    folder = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    path = copy_table(spark, tables, "migration_history", folder)
    before = spark.read.parquet(path).count()
    now = dt.datetime(2030, 1, 1)
    added = appends.append_migrations(spark, path, ["initial_setup", "add_sku_column", "initial_setup",
                                                    "x_new"], now=now)
    names = [r.migration_name for r in added.orderBy("id").collect()]
    assert "x_new" in names and len(names) == len(set(names))
    assert spark.read.parquet(path).count() == before + len(names)
    again = appends.append_migrations(spark, path, ["initial_setup", "add_sku_column", "x_new"], now=now)
    assert again.count() == 0


def test_insert_if_absent_twice_adds_nothing(spark, tables):
    folder = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    path = copy_table(spark, tables, "product_versions", folder)
    incoming = topics.insert_if_absent_products(spark, tables["odd"])
    first = appends.append_absent(spark, incoming, path)
    assert first.count() == incoming.count() > 0
    assert appends.append_absent(spark, incoming, path).count() == 0


def test_refresh_entry_point(spark, tables):
    from ledgerflow.sinks.summary import refresh_daily_sales, seed_summary
    folder = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    root = os.path.join(folder, "summary")
    seed_summary(spark, tables["odd"], root)
    stored = spark.read.parquet(os.path.join(tables["odd"], "daily_sales_stats.parquet")).count()
    as_of = dt.date(2025, 6, 5)
    out = refresh_daily_sales(spark, tables["odd"], root, as_of=as_of)
    rows = out.collect()
    old = [r for r in rows if r.date < as_of - dt.timedelta(days=1)]
    assert len(old) == spark.read.parquet(os.path.join(tables["odd"], "daily_sales_stats.parquet")) \
        .filter(f"date < date'{as_of - dt.timedelta(days=1)}'").count()
    new = [r for r in rows if r.date >= as_of - dt.timedelta(days=1)]
    assert new and len({r.date for r in new}) == len(new)
    assert stored >= len(old)
    again = refresh_daily_sales(spark, tables["odd"], root, as_of=as_of)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_seed_insert_fills_defaults_and_ids(spark):
    from decimal import Decimal
    from ledgerflow.schemas import ORDER_VERSIONS
    from ledgerflow.sinks.seed import insert_rows
    now = dt.datetime(2025, 6, 1, 10, 0, 0)
    existing = spark.createDataFrame([], ORDER_VERSIONS).drop("kafka_timestamp")
    # Made-up customers for the test.
    rows = [{"customer_name": "John Doe", "status": "completed", "total_amount": Decimal("59.98")},
            {"customer_name": "Jane Smith", "total_amount": Decimal("29.99")}]
    out = insert_rows(spark, "orders", rows, existing, now=now).orderBy("id").collect()
    assert [(r.id, r.status, r.created_at) for r in out] == [(1, "completed", now), (2, "pending", now)]


def test_offsets_skip_the_backlog(spark, tables):
    from ledgerflow.sources.topics import from_offsets, latest_offsets
    recs = spark.read.parquet(os.path.join(tables["odd"], "cdc_messages.parquet"))
    start = {r.kafka_partition: r.start_offset for r in latest_offsets(recs).collect()}
    assert from_offsets(recs, start).count() == 0
    assert from_offsets(recs, {p: 0 for p in start}).count() == recs.count()


def test_create_tables_and_sorted_append(spark, tables):
    from ledgerflow.sinks.tables_ddl import append_sorted, create_tables
    made = create_tables(spark, database="shop_test", reset=True)
    assert "shop_test.item_versions" in made
    items = spark.read.parquet(os.path.join(tables["odd"], "item_versions.parquet"))
    append_sorted(items, "shop_test.item_versions")
    append_sorted(items, "shop_test.item_versions")
    assert spark.table("shop_test.item_versions").count() == 2 * items.count()
    create_tables(spark, database="shop_test", reset=True)
    assert spark.table("shop_test.item_versions").count() == 0
