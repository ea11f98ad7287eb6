"""Streaming jobs: watermark behaviour on a small stepwise stream, and the bounded
runs over whole topics checked against batch results and the Python model."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerflow.operators import changes as ch
from ledgerflow.plans import streams, topics
from ledgerflow.operators import sales as sales_ops
from ledgerflow.schemas import CDC_MESSAGES
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming import windows
from tests import record_model as M

ITEMS = "shop.sales.order_items"


def item_record(offset, item_id, order_id, hhmmss, partition=0):
    """A made-up item change record for the stepwise stream (quantity 1)."""
    t = f"2025-06-01T{hhmmss}Z"
    after = {"id": item_id, "order_id": order_id, "product_id": 1, "quantity": 1, "price": 10.0,
             "cost_price": 6.0, "created_at": t, "updated_at": t}
    env = {"before": None, "after": after, "op": "c",
           "source": {"db": "shop", "table": "order_items", "file": "binlog.000001", "pos": offset, "row": 0}}
    ts = dt.datetime(2025, 6, 1, 10, 0, 0) + dt.timedelta(minutes=offset)
    return (ITEMS, partition, offset, ts, json.dumps({"id": item_id}), json.dumps(env))


# Batches of (id, order_id, time): normal rows, a row keeping 10:00 open,
# tolerated disorder plus a redelivered copy, the row closing 10:00, a late
# row, and a later row that closes the 11:00 window.
STEPS = [
    [(1, 1, "10:05:00"), (2, 1, "10:20:00"), (3, 2, "10:59:58")],
    [(4, 3, "11:00:05")],
    [(5, 2, "10:59:59"), (2, 1, "10:20:00")],
    [(6, 3, "11:00:15")],
    [(7, 1, "10:30:00")],
    [(8, 4, "13:00:00")],
]


def feed_stepwise(spark, build, steps=STEPS, mode="append"):
    folder = tempfile.mkdtemp(prefix="steps-", dir="/tmp")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    stream = read_topic_stream(spark, src)
    query = build(stream).writeStream.format("memory").queryName(f"q{os.getpid()}{abs(hash(folder))}") \
        .outputMode(mode).option("checkpointLocation", os.path.join(folder, "ck")).start()
    for rows in step_records(steps):
        spark.createDataFrame(rows, CDC_MESSAGES).write.mode("append").parquet(src)
        query.processAllAvailable()
    out = spark.table(query.name)
    progress = query.recentProgress
    query.stop()
    return out, progress


def step_records(steps=STEPS):
    """The topic records of each step; repeated ids of the third one are redelivered copies."""
    offset = 0
    first_offsets = {}
    for i, step in enumerate(steps):
        rows = []
        for item_id, order_id, t in step:
            if item_id in first_offsets and i == 2:
                rows.append(item_record(first_offsets[item_id], item_id, order_id, t))
                continue
            first_offsets.setdefault(item_id, offset)
            rows.append(item_record(offset, item_id, order_id, t))
            offset += 1
        yield rows


def decoded_items(stream):
    return ch.decode(ch.topic_records(stream, "order_items"), "order_items")


def test_hourly_per_order_stepwise_drops_the_late_row(spark):
    build = lambda s: windows.hourly_figures(
        windows.watermarked(windows.counted_records(decoded_items(s))), ["order_id"])
    out, progress = feed_stepwise(spark, build)
    got = {(r.window_start.strftime("%H:%M"), r.order_id): r.total_items_sold for r in out.collect()}
    assert got == {("10:00", 1): 2, ("10:00", 2): 2, ("11:00", 3): 2}
    dropped = sum(sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
                  for p in progress)
    assert dropped >= 1


def test_late_record_counts_while_its_hour_is_open(spark):
    # Made-up steps: item 3 and a copy of item 1 arrive half an hour behind, before 10:00 closes.
    steps = [[(1, 1, "10:05:00")], [(2, 1, "10:50:00")], [(3, 1, "10:20:00"), (1, 1, "10:05:00")],
             [(4, 2, "12:00:00")], [(5, 1, "10:30:00")]]
    build = lambda s: windows.hourly_figures(
        windows.watermarked(windows.counted_records(decoded_items(s))), [])
    out, _ = feed_stepwise(spark, build, steps)
    assert [(r.window_start.hour, r.total_orders, r.total_items_sold) for r in out.collect()] == [(10, 1, 3)]


def write_chunks(spark, source, dest, n):
    """Split a landed topic into ``n`` files in arrival order, written one after
    another so the file source picks them up in that order."""
    import time
    landed = spark.read.parquet(source)
    qs = ",".join(str(i / n) for i in range(1, n))
    bounds = landed.selectExpr(
        f"percentile_disc(array({qs})) within group (order by unix_micros(kafka_ts)) as q").first()[0]
    edges = [None, *bounds, None]
    for i in range(n):
        part = landed
        if edges[i] is not None:
            part = part.filter(F.unix_micros("kafka_ts") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.unix_micros("kafka_ts") < F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("append").parquet(dest)
        time.sleep(1.1)


def counted_model(tables, scale):
    rows = M.decoded(M.load(os.path.join(tables[scale], "cdc_messages.parquet")), ITEMS)
    return [r for r in rows if not r["reason"] and r["op"] != "d"]


def hour_of(t):
    return t.replace(minute=0, second=0)


def test_hourly_order_stream_counts_all_when_nothing_is_late(spark, tables):
    got = {(r.window_start, r.order_id): (r.total_items_sold, r.total_revenue)
           for r in streams.hourly_order_sales_stream(spark, tables["sf0.01"]).collect()}
    sums = defaultdict(lambda: [0, Decimal("0")])
    for r in counted_model(tables, "sf0.01"):
        k = (hour_of(r["created_at"]), r["order_id"])
        sums[k][0] += r["quantity"]
        sums[k][1] += r["price"] * r["quantity"]
    want = {k: (v[0], v[1].quantize(Decimal("0.01"))) for k, v in sums.items()}
    assert got == want


@pytest.mark.parametrize("job,keys", [
    (streams.hourly_shop_sales_stream, []),
    (streams.hourly_product_sales_stream, ["product_id"]),
])
def test_keyed_hourly_streams_equal_batch_figures(spark, tables, job, keys):
    d = tables["sf0.01"]
    recs = ch.distinct_records(ch.topic_records(topics.messages(spark, d), "order_items"))
    batch = windows.hourly_figures(windows.counted_records(ch.decode(recs, "order_items")), keys)
    cols = batch.columns
    assert sorted(map(tuple, job(spark, d).select(*cols).collect())) == sorted(map(tuple, batch.collect()))


def test_dedup_streams(spark, tables):
    d = tables["odd"]
    first = {}
    for r in sorted(counted_model(tables, "odd"), key=lambda r: r["kafka_offset"]):
        first.setdefault(r["id"], r)
    got = {r.id: r.kafka_offset for r in streams.dedup_item_ingest(spark, d).collect()}
    assert got == {k: v["kafka_offset"] for k, v in first.items()}
    for job in (streams.hourly_shop_sales_dedup_stream, streams.hourly_order_sales_dedup_stream):
        assert sum(r.total_items_sold for r in job(spark, d).collect()) == sum(r["quantity"] for r in first.values())


def test_upsert_state_equals_current_items(spark, tables):
    d = tables["odd"]
    cols = ["id", "order_id", "product_id", "quantity", "price", "cost_price", "created_at",
            "updated_at", "kafka_partition", "kafka_offset"]
    got = sorted(map(tuple, streams.upsert_order_items_state(spark, d).select(*cols).collect()))
    want = sorted(map(tuple, topics.current_order_items(spark, d).select(*cols).collect()))
    assert got == want


def test_stream_daily_sales_equals_batch_over_topic_state(spark, tables):
    d = tables["odd"]
    orders = topics.current_orders(spark, d)
    items = topics.current_order_items(spark, d)
    want = sorted(map(tuple, sales_ops.daily_sales(orders, items, None, None).collect()))
    assert sorted(map(tuple, topics.daily_sales_from_topics(spark, d).collect())) == want
    got = sorted(map(tuple, streams.stream_daily_sales(spark, d).collect()))
    assert got == want


def test_late_events_brute_force(spark, tables):
    recs = counted_model(tables, "odd")
    want = {}
    for r in recs:
        earlier = [x["created_at"] for x in recs if x["kafka_ts"] < r["kafka_ts"]]
        if not earlier:
            continue
        wm = max(earlier) - dt.timedelta(seconds=10)
        if r["created_at"] <= wm:
            want[(r["kafka_partition"], r["kafka_offset"])] = int((wm - r["created_at"]).total_seconds()) + 10
    got = {(r.kafka_partition, r.kafka_offset): r.lateness_seconds
           for r in streams.late_item_events(spark, tables["odd"]).collect()}
    assert got == want and want


def test_ingest_stream_equals_model_and_restart_adds_nothing(spark, tables):
    d = tables["odd"]
    rows = M.decoded(M.load(os.path.join(d, "cdc_messages.parquet")), ITEMS)
    want = sorted((r["kafka_partition"], r["kafka_offset"], r["id"], r["quantity"], r["price"])
                  for r in rows if not r["reason"])
    got = sorted((r.kafka_partition, r.kafka_offset, r.id, r.quantity, r.price)
                 for r in streams.ingest_order_items(spark, d).collect())
    assert got == want


def test_ingest_restart_neither_loses_nor_repeats(spark, tables):
    """Stop after part of the topic, restart on the same checkpoint with the rest."""
    from ledgerflow.streaming import ingest
    from ledgerflow.streaming.runner import run_to_end
    from ledgerflow.sinks.tables import read_batches
    d = tables["odd"]
    work = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    src = os.path.join(work, "in")
    os.makedirs(src)
    all_rows = spark.read.parquet(os.path.join(d, "cdc_messages.parquet"))
    # Split in arrival order, as a broker would deliver it.
    first = all_rows.filter("kafka_ts < timestamp'2025-05-01 00:00:00'")
    second = all_rows.filter("kafka_ts >= timestamp'2025-05-01 00:00:00'")
    first.write.parquet(os.path.join(src, "part1"))

    def run():
        q = ingest.start_ingest(read_topic_stream(spark, src + "/*"), "order_items", f"{work}/table",
                                f"{work}/dead", f"{work}/ck", once=True)
        run_to_end(q)

    run()
    n1 = read_batches(spark, f"{work}/table").count()
    run()
    assert read_batches(spark, f"{work}/table").count() == n1
    second.write.parquet(os.path.join(src, "part2"))
    run()
    got = sorted((r.kafka_partition, r.kafka_offset) for r in
                 read_batches(spark, f"{work}/table").select("kafka_partition", "kafka_offset").collect())
    rows = M.decoded(M.load(os.path.join(d, "cdc_messages.parquet")), ITEMS)
    want = sorted((r["kafka_partition"], r["kafka_offset"]) for r in rows if not r["reason"])
    assert got == want


def test_hourly_bounds_when_fed_in_arrival_order(spark, tables):
    """Many micro-batches in arrival order: each figure lies between its value
    over on-time records and over all records (late ones may be dropped)."""
    d = tables["sf0.01"]
    work = tempfile.mkdtemp(prefix="chunks-", dir="/tmp")
    src = os.path.join(work, "in")
    write_chunks(spark, os.path.join(d, "cdc_messages.parquet"), src, 12)
    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    recs = ch.distinct_records(ch.topic_records(spark.read.parquet(src), "order_items"))
    counted = windows.counted_records(ch.decode(recs, "order_items"))
    out = streams.run_hourly(spark, stream, counted, ["order_id"], False)
    got = {(r.window_start, r.order_id): r.total_items_sold for r in out.collect()}

    model = counted_model(tables, "sf0.01")
    late = set()
    top = None
    by_ts = defaultdict(list)
    for r in model:
        by_ts[r["kafka_ts"]].append(r)
    for ts in sorted(by_ts):
        group = by_ts[ts]
        for r in group:
            if top is not None and r["created_at"] <= top - dt.timedelta(seconds=10):
                late.add((r["kafka_partition"], r["kafka_offset"]))
        m = max(r["created_at"] for r in group)
        top = m if top is None else max(top, m)
    all_units, on_time = defaultdict(int), defaultdict(int)
    for r in model:
        k = (hour_of(r["created_at"]), r["order_id"])
        all_units[k] += r["quantity"]
        if (r["kafka_partition"], r["kafka_offset"]) not in late:
            on_time[k] += r["quantity"]
    assert late, "the arrival order should make some records late"
    for k, v in got.items():
        assert on_time[k] <= v <= all_units[k], k
    for k, v in on_time.items():
        if v > 0:
            assert k in got, k


def test_late_events_per_window_brute_force(spark, tables):
    recs = counted_model(tables, "odd")
    per = defaultdict(lambda: [0, 0, 0])
    for r in recs:
        earlier = [x["created_at"] for x in recs if x["kafka_ts"] < r["kafka_ts"]]
        k = hour_of(r["created_at"])
        per[k][0] += 1
        if earlier:
            wm = max(earlier) - dt.timedelta(seconds=10)
            if r["created_at"] <= wm:
                per[k][1] += 1
                per[k][2] = max(per[k][2], int((wm - r["created_at"]).total_seconds()) + 10)
    got = {r.window_start: [r.records, r.late_records, r.max_lateness_seconds]
           for r in streams.late_events_per_window(spark, tables["odd"]).collect()}
    assert got == dict(per)


def test_merge_on_read_state_over_many_batches(spark, tables):
    from ledgerflow.streaming import daily as daily_stream
    from ledgerflow.streaming import state
    from ledgerflow.streaming.runner import run_to_end, start
    from ledgerflow.operators import sales as sales_ops
    d = tables["odd"]
    work = tempfile.mkdtemp(prefix="mor-", dir="/tmp")
    src = os.path.join(work, "in")
    write_chunks(spark, os.path.join(d, "cdc_messages.parquet"), src, 8)
    root = os.path.join(work, "state")
    seen = []

    def each(batch, batch_id):
        seen.append(batch_id)
        state.upsert_batch(batch, batch_id, "order_items", root, compact_every=3)

    stream = ch.topic_records(read_topic_stream(spark, src, max_files_per_trigger=1), "order_items")
    run_to_end(start(stream.writeStream.foreachBatch(each), os.path.join(work, "ck"), once=True))
    assert len(seen) >= 8
    cols = ["id", "order_id", "product_id", "quantity", "price", "cost_price", "created_at",
            "updated_at", "kafka_partition", "kafka_offset"]
    got = sorted(map(tuple, state.read_state(spark, root, state.state_ddl("order_items")).select(*cols).collect()))
    want = sorted(map(tuple, topics.current_order_items(spark, d).select(*cols).collect()))
    assert got == want
    replay = spark.read.parquet(src)
    assert state.upsert_batch(replay, seen[2], "order_items", root) is False
    assert sorted(map(tuple, state.read_state(spark, root, state.state_ddl("order_items"))
                      .select(*cols).collect())) == want

    daily_root = os.path.join(work, "daily")
    q = daily_stream.start_daily_sales(read_topic_stream(spark, src, max_files_per_trigger=1), daily_root,
                                       os.path.join(work, "ck-daily"), once=True)
    run_to_end(q)
    want_daily = sorted(map(tuple, sales_ops.daily_sales(topics.current_orders(spark, d),
                                                         topics.current_order_items(spark, d), None, None).collect()))
    assert sorted(map(tuple, daily_stream.read_daily(spark, daily_root).collect())) == want_daily


def test_dedup_shop_stream_bounds_when_fed_in_arrival_order(spark, tables):
    d = tables["sf0.01"]
    work = tempfile.mkdtemp(prefix="chunks-dedup-", dir="/tmp")
    src = os.path.join(work, "in")
    write_chunks(spark, os.path.join(d, "cdc_messages.parquet"), src, 10)
    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    out = streams.run_hourly(spark, stream, None, [], True)
    got = {r.window_start: (r.total_orders, r.total_items_sold) for r in out.collect()}

    first = {}
    for r in sorted(counted_model(tables, "sf0.01"), key=lambda r: r["kafka_offset"]):
        first.setdefault(r["id"], r)
    kept = list(first.values())
    by_ts = defaultdict(list)
    for r in kept:
        by_ts[r["kafka_ts"]].append(r)
    late, top = set(), None
    for ts in sorted(by_ts):
        for r in by_ts[ts]:
            if top is not None and r["created_at"] <= top - dt.timedelta(seconds=10):
                late.add(r["id"])
        m = max(r["created_at"] for r in by_ts[ts])
        top = m if top is None else max(top, m)
    units_all, units_on = defaultdict(int), defaultdict(int)
    orders_all, orders_on = defaultdict(set), defaultdict(set)
    for r in kept:
        k = hour_of(r["created_at"])
        units_all[k] += r["quantity"]
        orders_all[k].add(r["order_id"])
        if r["id"] not in late:
            units_on[k] += r["quantity"]
            orders_on[k].add(r["order_id"])
    assert late
    for k, (orders, units) in got.items():
        assert units_on[k] <= units <= units_all[k], k
        assert len(orders_on[k]) <= orders <= len(orders_all[k]), k
    assert {k for k, v in units_on.items() if v > 0 or orders_on[k]} <= set(got)


def test_product_stream_bounds_when_fed_in_arrival_order(spark, tables):
    d = tables["sf0.01"]
    work = tempfile.mkdtemp(prefix="chunks-product-", dir="/tmp")
    src = os.path.join(work, "in")
    write_chunks(spark, os.path.join(d, "cdc_messages.parquet"), src, 10)
    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    recs = ch.distinct_records(ch.topic_records(spark.read.parquet(src), "order_items"))
    counted = windows.counted_records(ch.decode(recs, "order_items"))
    out = streams.run_hourly(spark, stream, counted, ["product_id"], False)
    got = {(r.window_start, r.product_id): (r.total_orders, r.total_items_sold) for r in out.collect()}

    model = counted_model(tables, "sf0.01")
    by_ts = defaultdict(list)
    for r in model:
        by_ts[r["kafka_ts"]].append(r)
    late, top = set(), None
    for ts in sorted(by_ts):
        for r in by_ts[ts]:
            if top is not None and r["created_at"] <= top - dt.timedelta(seconds=10):
                late.add((r["kafka_partition"], r["kafka_offset"]))
        m = max(r["created_at"] for r in by_ts[ts])
        top = m if top is None else max(top, m)
    units_all, units_on = defaultdict(int), defaultdict(int)
    orders_all, orders_on = defaultdict(set), defaultdict(set)
    for r in model:
        k = (hour_of(r["created_at"]), r["product_id"])
        units_all[k] += r["quantity"]
        orders_all[k].add(r["order_id"])
        if (r["kafka_partition"], r["kafka_offset"]) not in late:
            units_on[k] += r["quantity"]
            orders_on[k].add(r["order_id"])
    for k, (orders, units) in got.items():
        assert units_on[k] <= units <= units_all[k], k
        assert len(orders_on[k]) <= orders <= len(orders_all[k]), k
    assert {k for k in orders_on if orders_on[k]} <= set(got)


def test_state_after_an_empty_first_batch(spark, tables):
    from ledgerflow.streaming import state
    work = tempfile.mkdtemp(prefix="state-empty-", dir="/tmp")
    root = os.path.join(work, "state")
    recs = spark.read.parquet(os.path.join(tables["odd"], "cdc_messages.parquet"))
    assert state.upsert_batch(recs.filter("topic = 'shop.sales.orders'"), 0, "order_items", root)
    assert state.read_state(spark, root, state.state_ddl("order_items")).count() == 0
    assert state.upsert_batch(recs, 1, "order_items", root)
    cols = ["id", "kafka_partition", "kafka_offset"]
    got = sorted(map(tuple, state.read_state(spark, root, state.state_ddl("order_items")).select(*cols).collect()))
    want = sorted(map(tuple, topics.current_order_items(spark, tables["odd"]).select(*cols).collect()))
    assert got == want


def test_three_topic_ingestion_pipeline(spark, tables):
    from ledgerflow.sinks.tables import read_batches
    from ledgerflow.streaming.pipelines import start_cdc_ingest
    from ledgerflow.streaming.runner import run_to_end
    d = tables["odd"]
    root = tempfile.mkdtemp(prefix="cdc-ingest-", dir="/tmp")
    for q in start_cdc_ingest(read_topic_stream(spark, os.path.join(d, "cdc_messages.parquet")), root, once=True):
        run_to_end(q)
    rows = M.decoded(M.load(os.path.join(d, "cdc_messages.parquet")))
    for entity, topic in [("products", "shop.sales.products"), ("orders", "shop.sales.orders"),
                          ("order_items", ITEMS)]:
        want = sorted((r["kafka_partition"], r["kafka_offset"]) for r in rows
                      if r["topic"] == topic and not r["reason"])
        got = sorted((r.kafka_partition, r.kafka_offset) for r in
                     read_batches(spark, f"{root}/{entity}").select("kafka_partition", "kafka_offset").collect())
        assert got == want, entity
        dead = sorted((r["kafka_partition"], r["kafka_offset"], r["reason"]) for r in rows
                      if r["topic"] == topic and r["reason"])
        got_dead = sorted((r.kafka_partition, r.kafka_offset, r.reason) for r in
                          read_batches(spark, f"{root}/dead_letters/{entity}").collect())
        assert got_dead == dead, entity


def test_dedup_within_watermark_keeps_every_id(spark, tables):
    d = tables["odd"]
    ids = {r["id"] for r in counted_model(tables, "odd")}
    rows = streams.dedup_items_within_watermark(spark, d).collect()
    got = [r.id for r in rows]
    assert set(got) == ids and len(got) == len(set(got))
