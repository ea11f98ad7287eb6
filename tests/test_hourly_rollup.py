"""Hourly rows rolled up to days: an order that spans hours counts once a day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_DOWN, Decimal

from ledgerflow.plans import streams, topics


def test_daily_roll_up_equals_brute_force(spark, tables):
    folder = tables["odd"]
    records = {(r.kafka_partition, r.kafka_offset): r for r in
               topics.accepted_records(spark, folder, "order_items").where("op IS DISTINCT FROM 'd'").collect()}
    days = defaultdict(lambda: [set(), 0, Decimal(0), Decimal(0)])
    hours = defaultdict(set)
    for r in records.values():
        day = days[r.created_at.date()]
        day[0].add(r.order_id)
        day[1] += r.quantity
        day[2] += r.quantity * r.price
        day[3] += r.quantity * r.cost_price
        hours[r.created_at.date(), r.order_id].add(r.created_at.hour)
    assert any(len(h) > 1 for h in hours.values())
    cents = Decimal("0.01")
    want = {d: (len(o), n, rev, cost, rev - cost, (rev / len(o)).quantize(cents, ROUND_DOWN)) for d, (o, n, rev, cost) in days.items()}
    got = {r.date: tuple(r)[1:] for r in streams.hourly_sales_to_daily(spark, folder).collect()}
    assert got == want and all(isinstance(d, dt.date) for d in got)
