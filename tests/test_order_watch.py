"""Stalled-order alerts, late shares and the ingestion audit against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from ledgerflow.operators import completeness
from ledgerflow.plans import streams
from ledgerflow.schemas import CDC_MESSAGES
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming import missing_orders, stalled
from ledgerflow.streaming.runner import run_to_end
from tests import record_model as M

ORDERS = "shop.sales.orders"
ITEMS = "shop.sales.order_items"


def stalled_model(records, hours=24):
    """{id: (name, total, opened, due)} by scanning every record of each order."""
    newest = max(r["kafka_ts"] for r in records if r["topic"] == ORDERS)
    by_id = {}
    for r in M.decoded(records, ORDERS):
        if not r["reason"]:
            by_id.setdefault(r["id"], []).append(r)
    out = {}
    for order_id, changes in by_id.items():
        first = min(changes, key=lambda r: r["kafka_offset"])
        due = first["kafka_ts"] + dt.timedelta(hours=hours)
        pending = [r["op"] != "d" and r["status"] == "pending" for r in changes if r["kafka_ts"] < due]
        if all(pending) and due <= newest:
            out[order_id] = (first["customer_name"], first["total_amount"], first["kafka_ts"].replace(tzinfo=None),
                             due.replace(tzinfo=None))
    return out


def alerts_by_id(df):
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.customer_name, r.total_amount, r.opened_at, r.due_at) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stalled_orders_equal_model(spark, tables, scale):
    want = stalled_model(M.load(os.path.join(tables[scale], "cdc_messages.parquet")))
    assert alerts_by_id(streams.stalled_orders_stream(spark, tables[scale])) == want and want


def test_stalled_orders_fall_due_once_over_many_restarts(spark, tables):
    """The topic in five parts by arrival, each read after a restart, then the first part again."""
    records = sorted(M.load(os.path.join(tables["sf0.01"], "cdc_messages.parquet")), key=lambda r: r["kafka_ts"])
    work = tempfile.mkdtemp(prefix="stalled-", dir="/tmp")
    size = len(records) // 5 + 1
    parts = [records[i:i + size] for i in range(0, len(records), size)]
    seen = 0
    for n, part in enumerate([*parts, parts[0]]):
        rows = [tuple(r[f] for f in CDC_MESSAGES.fieldNames()) for r in part]
        spark.createDataFrame(rows, CDC_MESSAGES).coalesce(1).write.parquet(f"{work}/in/part{n}")
        run_to_end(stalled.start_stalled_orders(read_topic_stream(spark, f"{work}/in/*"), f"{work}/alerts",
                                                f"{work}/checkpoint", once=True))
        got = alerts_by_id(stalled.read_alerts(spark, f"{work}/alerts"))
        assert len(got) >= seen
        seen = len(got)
    assert got == stalled_model(records)


def missing_model(records, minutes=60):
    """{id: (order, arrived, due)} of the items whose order has no record up to the due time."""
    until = min(max(r["kafka_ts"] for r in records if r["topic"] == topic) for topic in (ORDERS, ITEMS))
    there, opening = {}, {}
    for r in M.decoded(records, ORDERS):
        if not r["reason"]:
            there[r["id"]] = min(there.get(r["id"], r["kafka_ts"]), r["kafka_ts"])
    for r in M.decoded(records, ITEMS):
        if not r["reason"] and (r["id"] not in opening or r["kafka_offset"] < opening[r["id"]]["kafka_offset"]):
            opening[r["id"]] = r
    out = {}
    for r in opening.values():
        due = r["kafka_ts"] + dt.timedelta(minutes=minutes)
        came = there.get(r["order_id"])
        if r["op"] != "d" and due <= until and (came is None or came > due):
            out[r["id"]] = (r["order_id"], r["kafka_ts"].replace(tzinfo=None), due.replace(tzinfo=None))
    return out


def missing_by_id(df):
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.order_id, r.arrived_at, r.due_at) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_orders_equal_model(spark, tables, scale):
    want = missing_model(M.load(os.path.join(tables[scale], "cdc_messages.parquet")))
    assert missing_by_id(streams.missing_order_alerts_stream(spark, tables[scale])) == want and want


def test_missing_orders_fall_due_once_over_restarts(spark, tables):
    """The topics in four parts by arrival, each read after a restart, then the first part again."""
    records = sorted(M.load(os.path.join(tables["sf0.01"], "cdc_messages.parquet")), key=lambda r: r["kafka_ts"])
    work = tempfile.mkdtemp(prefix="missing-", dir="/tmp")
    size = len(records) // 4 + 1
    parts = [records[i:i + size] for i in range(0, len(records), size)]
    for n, part in enumerate([*parts, parts[0]]):
        rows = [tuple(r[f] for f in CDC_MESSAGES.fieldNames()) for r in part]
        spark.createDataFrame(rows, CDC_MESSAGES).coalesce(1).write.parquet(f"{work}/in/part{n}")
        run_to_end(missing_orders.start_missing_orders(read_topic_stream(spark, f"{work}/in/*"), f"{work}/alerts",
                                                       f"{work}/checkpoint", once=True))
    want = missing_model(records)
    assert missing_by_id(missing_orders.read_alerts(spark, f"{work}/alerts")) == want and want


def test_late_shares_add_up_to_the_late_records(spark, tables):
    rows = streams.hourly_late_share_by_partition(spark, tables["odd"]).collect()
    late = Counter(r.kafka_partition for r in streams.late_item_events(spark, tables["odd"]).collect())
    per_partition = Counter()
    for r in rows:
        per_partition[r.kafka_partition] += r.late_records
        assert r.late_share == r.late_records / r.records
    assert +per_partition == late and late


def test_ingestion_audit_accounts_for_every_record(spark, tables):
    records = M.load(os.path.join(tables["odd"], "cdc_messages.parquet"))
    landed = Counter((r["topic"], r["kafka_partition"]) for r in records)
    outcome = Counter()
    offsets = {}
    for r in M.distinct(records):
        key, decoded = (r["topic"], r["kafka_partition"]), M.decode(r)
        offsets.setdefault(key, []).append(r["kafka_offset"])
        outcome[key, "skipped" if decoded is None else "rejected" if decoded["reason"] else "stored"] += 1
    got = {(r.topic, r.kafka_partition): tuple(r)[2:] for r in
           streams.ingest_completeness_audit(spark, tables["odd"]).collect()}
    assert got == {k: (min(o), max(o), len(o), landed[k] - len(o), max(o) - min(o) + 1 - len(o),
                       outcome[k, "stored"], outcome[k, "rejected"], outcome[k, "skipped"])
                   for k, o in offsets.items()}


def test_misplaced_records_are_found(spark):
    """Made-up positions: 1 stored, 2 lost, 3 stored twice, 4 empty, 5 stored and rejected, 6 never landed."""
    at = dt.datetime(2025, 6, 1)
    landed = [(ORDERS, 0, n, at, None, "{}" if n == 4 else '{"id": 1}') for n in range(1, 6)]
    position = "topic string, kafka_partition int, kafka_offset long"
    stored = spark.createDataFrame([(ORDERS, 0, n) for n in (1, 3, 3, 5, 6)], position)
    dead = spark.createDataFrame([(ORDERS, 0, 5)], position)
    outcomes = completeness.record_outcomes(spark.createDataFrame(landed, CDC_MESSAGES), stored, dead)
    assert {r.kafka_offset for r in completeness.misplaced_records(outcomes).collect()} == {2, 3, 5, 6}
