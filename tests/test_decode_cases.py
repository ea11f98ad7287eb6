"""Decoding single made-up change records, one odd case at a time."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerflow.operators import changes as ch
from ledgerflow.schemas import CDC_MESSAGES

ITEMS = "shop.sales.order_items"
PRODUCTS = "shop.sales.products"
T = "2025-06-01T10:00:00Z"
TEN = dt.datetime(2025, 6, 1, 10, 0, 0)
TS = dt.datetime(2025, 6, 1, 10, 0, 1)


def item(**over):
    row = {"id": 2, "order_id": 1, "product_id": 2, "quantity": 1, "price": 19.99, "cost_price": 15.0,
           "created_at": T, "updated_at": T}
    row.update(over)
    return {k: v for k, v in row.items() if v is not ...}


def envelope(after, op="c"):
    return {"before": None, "after": after, "op": op,
            "source": {"db": "shop", "table": "order_items", "file": "binlog.000001", "pos": 1, "row": 0}}


def decode_one(spark, payload, topic=ITEMS, entity="order_items"):
    text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    df = spark.createDataFrame([(topic, 0, 0, TS, '{"id":2}', text)], CDC_MESSAGES)
    rows = ch.decode(df, entity).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize("price,expected", [
    (19.99, D("19.99")), (19.999, D("19.99")), (-19.999, D("-19.99")), ("19.99", D("19.99"))])
def test_flat_money_is_cut_toward_zero(spark, price, expected):
    assert decode_one(spark, item(price=price)).price == expected


@pytest.mark.parametrize("encoded,expected", [("C7c=", D("29.99")), ("B88=", D("19.99")), ("9Ek=", D("-29.99"))])
def test_envelope_money_in_base64(spark, encoded, expected):
    assert decode_one(spark, envelope(item(price=encoded))).price == expected


def test_defaults_and_text(spark):
    r = decode_one(spark, item(quantity=..., extra_key="ignored"))
    assert r.quantity == 0 and r.reason is None
    p = decode_one(spark, {"id": "7", "name": "Product B", "description": None, "price": 19.99,
                           "cost_price": 15.0, "created_at": T, "updated_at": T}, PRODUCTS, "products")
    assert p.id == 7 and p.description == "" and p.name == "Product B"


@pytest.mark.parametrize("tail", ["] junk", "]", ",2", "}", ", 1]"])
def test_text_after_the_object_is_malformed(spark, tail):
    assert decode_one(spark, json.dumps(item()) + tail).reason == "malformed_json"


@pytest.mark.parametrize("payload", [None, "{}", " { } "])
def test_null_and_empty_payloads_are_skipped(spark, payload):
    assert decode_one(spark, payload) is None


@pytest.mark.parametrize("payload,reason", [
    ('{"id": 2, "order_id": 1, "created_at": "2025-06-01T1', "malformed_json"),
    ("[1, 2]", "malformed_json"),
    (item(id=...), "bad_id"),
    (item(id=7.5), "bad_id"),
    (item(id="x7"), "bad_id"),
    (envelope(None), "bad_id"),
    (item(created_at="yesterday"), "bad_timestamp"),
    (item(updated_at=...), "bad_timestamp"),
])
def test_rejections(spark, payload, reason):
    assert decode_one(spark, payload).reason == reason


@pytest.mark.parametrize("text", [
    "2025-06-01T10:00:00Z", "2025-06-01 10:00:00", "2025-06-01T12:00:00.987+02:00", "1748772000",
    "20250601100000", "01/06/2025 10:00:00", "Sun, 01 Jun 2025 10:00:00 GMT", " 2025-06-01 10:00:00 "])
def test_every_time_shape(spark, text):
    r = decode_one(spark, item(created_at=text, updated_at=text))
    assert r.reason is None and r.created_at == TEN and r.updated_at == TEN


def test_leading_whitespace_before_the_object(spark):
    r = decode_one(spark, "\n\t " + json.dumps(item()))
    assert r.reason is None and r.id == 2


def test_deletes(spark):
    before = item()
    d = decode_one(spark, {"before": before, "after": None, "op": "d", "source": {}})
    assert d.op == "d" and d.id == 2 and d.reason is None
    flat = decode_one(spark, item(__deleted="true"))
    assert flat.op == "d"


def test_item_defaults_apply_only_to_absent_keys(spark):
    now = dt.datetime(2030, 1, 1)
    from ledgerflow.functions.dates import as_instant
    df = spark.createDataFrame([
        (ITEMS, 0, 0, TS, "k", json.dumps(item(quantity=..., created_at=...))),
        (ITEMS, 0, 1, TS, "k", json.dumps(item(quantity=None))),
        (ITEMS, 0, 2, TS, "k", json.dumps(item(created_at="not a time"))),
    ], CDC_MESSAGES)
    rows = {r.kafka_offset: r for r in ch.decode(df, "order_items", item_defaults=as_instant(now)).collect()}
    assert rows[0].quantity == 1 and rows[0].created_at == now and rows[0].reason is None
    assert rows[1].quantity is None and rows[1].reason is None
    assert rows[2].reason == "bad_timestamp"


def test_an_object_of_unknown_fields_reads_as_a_map(spark):
    from pyspark.sql import functions as F
    from ledgerflow.functions.json_fields import record_keys, record_map
    rows = spark.createDataFrame([('{"b": 1, "a": {"c": null}}',), ("[1]",)], "t string").select(
        record_map(F.col("t")).alias("fields"), record_keys(F.col("t")).alias("names")).collect()
    assert rows[0].fields == {"b": "1", "a": '{"c":null}'} and rows[0].names == ["b", "a"] and rows[1].names is None
