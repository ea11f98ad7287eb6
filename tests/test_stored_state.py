"""Stored state in buckets: deletes and daily sales that rewrite only what they touch."""

from __future__ import annotations

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.versions import latest_items, latest_orders
from ledgerflow.plans import topics
from ledgerflow.sinks import deletes
from ledgerflow.sinks.buckets import StateTable
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import daily
from tests.compare import rows_of_spark


def files(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/rows/*/*/*.parquet")}


def test_a_change_leaves_other_buckets_alone_and_can_run_again(spark, tmp_path):
    table = StateTable(str(tmp_path / "t"), "id long, v string", span=10, buckets=8)
    rows = spark.createDataFrame([(i, "a") for i in [*range(40), 85, None]], "id long, v string")
    assert table.read(spark).count() == 0
    table.replace(rows, table.touched(rows), 0)
    before = files(table.root)
    for _ in range(2):
        table.replace(table.read(spark, [1], before=1).where("id < 15"), [1], 1)
        assert table.read(spark).count() == 37 and table.read(spark, before=1).count() == 42
    assert before.items() <= files(table.root).items()
    table.delete(spark.createDataFrame([(i,) for i in range(20, 30)], "gone long"), "gone")
    assert {r.id for r in table.read(spark).collect()} == {*range(15), *range(30, 40), 85, None}


def test_stored_deletes_follow_the_foreign_keys(spark, tables, tmp_path):
    folder = tables["sf0.001"]
    state = deletes.shop_state(str(tmp_path), span=50)
    deletes.store_state(spark, folder, state)
    versions = {name: read_table(spark, folder, name) for name in state}
    # A few requests, so that most of the state is not touched.
    requests = read_table(spark, folder, "delete_requests").orderBy("request_id").limit(4)
    want = deletes.apply_order_deletes(latest_orders(versions["order_versions"]), latest_items(versions["item_versions"]),
                                       requests, versions["order_versions"])
    before = files(state["order_versions"].root)
    for _ in range(2):
        decisions = deletes.delete_requested(spark, requests, state)
        left = [state[t].read(spark) for t in ("order_versions", "item_versions", "product_versions")]
        assert [rows_of_spark(t) for t in left[:2]] == [rows_of_spark(t.select(s.columns)) for t, s in zip(want, left)]
        gone = {r.product_id for r in decisions.where("allowed").collect()}
        assert not gone & {r.id for r in left[2].collect()}
        assert left[1].join(left[0], F.col("order_id") == left[0].id, "left_anti").join(
            requests, "order_id", "left_semi").count() == 0
    after = files(state["order_versions"].root)
    assert sum(after.get(path) == time for path, time in before.items()) > len(before) / 2


def test_daily_sales_with_retractions_equal_a_rerun(spark, tables, tmp_path):
    folder, root = tables["sf0.001"], str(tmp_path / "daily")
    records = topics.messages(spark, folder).where("topic <> 'shop.sales.products'")
    steps = 4
    part = F.ntile(steps).over(Window.orderBy("kafka_ts", "topic", "kafka_offset"))
    landed = records.withColumn("step", part).persist()
    for step in range(1, steps + 1):
        batch = landed.where(F.col("step") == step).drop("step")
        daily.daily_batch(batch, 2 * step, root, span=100)
    # A batch that comes again changes nothing.
    daily.daily_batch(batch, 2 * step, root, span=100)
    want = rows_of_spark(topics.daily_sales_from_topics(spark, folder))
    assert want and rows_of_spark(daily.read_daily(spark, root)) == want
    landed.unpersist()
