"""Topic-driven jobs checked record by record against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerflow.plans import topics
from tests import record_model as M

ITEMS, ORDERS, PRODUCTS = "shop.sales.order_items", "shop.sales.orders", "shop.sales.products"


def topic_rows(tables, scale):
    return M.load(os.path.join(tables[scale], "cdc_messages.parquet"))


def naive(t):
    if isinstance(t, dt.datetime) and t.tzinfo is not None:
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def as_tuple(r, cols):
    return tuple(naive(r[c]) if not isinstance(r[c], Decimal) else r[c].quantize(Decimal("0.01"))
                 for c in cols)


def spark_set(df, cols):
    return sorted(as_tuple(r.asDict(), cols) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_dead_letters(spark, tables, scale):
    want = sorted((r["topic"], r["kafka_partition"], r["kafka_offset"], r["payload"], r["reason"])
                  for r in M.decoded(topic_rows(tables, scale)) if r["reason"])
    got = sorted(tuple(r) for r in topics.dead_letter_messages(spark, tables[scale]).collect())
    assert got == want and want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("topic,job,fields", [
    (ITEMS, topics.current_order_items, M.ENTITY_FIELDS[ITEMS]),
    (ORDERS, topics.current_orders, M.ENTITY_FIELDS[ORDERS]),
    (PRODUCTS, topics.current_products, M.ENTITY_FIELDS[PRODUCTS]),
])
def test_current_state(spark, tables, scale, topic, job, fields):
    ok = [r for r in M.decoded(topic_rows(tables, scale), topic) if not r["reason"]]
    cols = [*fields, "kafka_partition", "kafka_offset"]
    want = sorted(as_tuple(r, cols) for r in M.latest(ok).values())
    assert spark_set(job(spark, tables[scale]), cols) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_times(spark, tables, scale):
    want = []
    for r in M.distinct(topic_rows(tables, scale)):
        d = M.decode(r)
        if d is None or d["reason"] == "malformed_json":
            continue
        import json
        obj = json.loads(r["payload"], parse_float=Decimal)
        img = (obj.get("before") if obj.get("op") == "d" else obj.get("after")) if "op" in obj else obj
        if not isinstance(img, dict):
            continue
        for f in ("created_at", "updated_at"):
            if f in img:
                raw = None if img[f] is None else M.text(img[f])
                want.append((r["topic"], r["kafka_partition"], r["kafka_offset"], f, raw,
                             M.parse_time(img[f])))
    got = [tuple(naive(x) for x in row) for row in topics.normalize_change_times(spark, tables[scale]).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_item_defaults(spark, tables):
    now = dt.datetime(2030, 1, 1, 12, 0, 0)
    rows = M.decoded(topic_rows(tables, "odd"), ITEMS, defaults_now=now)
    cols = [*M.ENTITY_FIELDS[ITEMS], "kafka_partition", "kafka_offset"]
    want = sorted((as_tuple(r, cols) for r in rows if not r["reason"] and r["op"] != "d"), key=str)
    got = sorted((as_tuple(r.asDict(), cols) for r in
                  topics.apply_item_defaults(spark, tables["odd"], now=now).collect()), key=str)
    assert got == want


def test_route_tables(spark, tables):
    import json
    want = []
    for r in M.distinct(topic_rows(tables, "odd")):
        try:
            obj = json.loads(r["payload"]) if r["payload"] else None
        except ValueError:
            continue
        if isinstance(obj, dict) and "op" in obj and isinstance(obj.get("source"), dict):
            src = obj["source"]
            q = f"{src.get('db')}.{src.get('table')}"
            if q in topics.DEFAULT_ALLOW:
                want.append((f"shop.{q}", src["table"], obj["op"], r["kafka_partition"],
                             r["kafka_offset"], r["topic"]))
    got = [tuple(x) for x in topics.cdc_route_tables(spark, tables["odd"]).collect()]
    assert sorted(got) == sorted(want) and want


def test_product_ids_and_inserts(spark, tables):
    d = tables["odd"]
    ok = [r for r in M.decoded(topic_rows(tables, "odd"), PRODUCTS) if not r["reason"]]
    stored = M.load(os.path.join(d, "product_versions.parquet"))
    top = max(r["id"] for r in stored)
    first = {}
    for r in sorted((r for r in ok if r["op"] == "c"), key=lambda r: r["kafka_offset"]):
        first.setdefault(r["id"], r)
    ranked = sorted(first.values(), key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"]))
    want = [(top + i + 1, r["id"], r["name"], r["kafka_partition"], r["kafka_offset"])
            for i, r in enumerate(ranked)]
    got = sorted(tuple(r) for r in topics.assign_product_ids(spark, d).collect())
    assert got == want
    ids = {r["id"] for r in stored}
    first_rc = {}
    for r in sorted((r for r in ok if r["op"] in ("r", "c")), key=lambda r: r["kafka_offset"]):
        first_rc.setdefault(r["id"], r)
    cols = M.ENTITY_FIELDS[PRODUCTS]
    want2 = sorted(as_tuple(r, cols) for k, r in first_rc.items() if k not in ids)
    assert spark_set(topics.insert_if_absent_products(spark, d), cols) == want2


def test_product_updates(spark, tables):
    from ledgerflow.plans.versions import latest_product_versions
    d = tables["odd"]
    now = dt.datetime(2030, 1, 1)
    ok = [r for r in M.decoded(topic_rows(tables, "odd"), PRODUCTS) if not r["reason"] and r["op"] == "u"]
    upd = {}
    for r in ok:
        if r["id"] not in upd or r["kafka_offset"] > upd[r["id"]]["kafka_offset"]:
            upd[r["id"]] = r
    want = []
    for c in latest_product_versions(spark, d).collect():
        c = c.asDict()
        c["description"] = c["description"] if c["description"] is not None else ""
        u = upd.get(c["id"])
        vals = ["name", "description", "price", "cost_price"]
        if u and any(c[v] != u[v] for v in vals):
            want.append((c["id"], *[u[v] for v in vals], naive(c["created_at"]), now, True))
        else:
            want.append((c["id"], *[c[v] for v in vals], naive(c["created_at"]), naive(c["updated_at"]), False))
    got = [tuple(naive(x) for x in r) for r in topics.apply_product_updates(spark, d, now=now).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(w[-1] for w in want)


def test_dead_letter_summary(spark, tables):
    from collections import Counter
    rows = M.decoded(topic_rows(tables, "odd"))
    want = Counter((r["topic"], r["reason"], naive(r["kafka_ts"]).date()) for r in rows if r["reason"])
    got = {(r.topic, r.reason, r.date): r.records for r in topics.dead_letter_summary(spark, tables["odd"]).collect()}
    assert got == dict(want)


def test_route_tables_with_custom_allow_list(spark, tables):
    out = topics.cdc_route_tables(spark, tables["odd"], allow=["shop.orders"], prefix="archive")
    rows = out.collect()
    assert rows and {r.route_topic for r in rows} == {"archive.shop.orders"}
    assert {r.source_table for r in rows} == {"orders"} and {r.topic for r in rows} == {"shop.sales.orders"}
    assert topics.cdc_route_tables(spark, tables["odd"], allow=["Shop.orders"]).count() == 0


def test_kafka_shaped_records_map_to_landed_columns(spark):
    from ledgerflow.sources.topics import _kafka_columns
    from ledgerflow.operators import changes as ch
    # Made-up record in the Kafka source's row shape (binary key and value).
    payload = '{"id": 2, "order_id": 1, "product_id": 2, "quantity": 1, "price": 19.99, "cost_price": 15.0, ' \
              '"created_at": "2025-06-01T10:00:00Z", "updated_at": "2025-06-01T10:00:00Z"}'
    raw = spark.createDataFrame(
        [(bytearray(b'{"id":2}'), bytearray(payload.encode()), ITEMS, 3, 42, dt.datetime(2025, 6, 1, 10, 0, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    landed = _kafka_columns(raw)
    assert landed.columns == ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "payload"]
    r = ch.accepted(ch.decode(landed, "order_items")).first()
    assert (r.kafka_partition, r.kafka_offset, r.id, r.price) == (3, 42, 2, Decimal("19.99"))
