"""Table-driven jobs against their DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import maintenance, reference_sql as R, versions
from tests.compare import assert_same, duck


def test_record_migrations_default_adds_nothing_new(spark, tables):
    d = tables["odd"]
    df = maintenance.record_migrations(spark, d)
    con = duck(d)
    assert df.count() == con.execute(
        "SELECT count(*) FROM (" + R.RECORD_MIGRATIONS_DEFAULT + ")").fetchall()[0][0]


def test_items_as_of_an_instant_inside_the_data(spark, tables):
    import datetime as dt
    d = tables["odd"]
    at = dt.datetime(2025, 5, 15, 12, 0, 0)
    sql = R.LATEST_ITEMS.replace("FROM item_versions)",
                                 "FROM item_versions WHERE updated_at <= TIMESTAMPTZ '2025-05-15 12:00:00+00')")
    assert sql != R.LATEST_ITEMS
    assert_same(versions.order_items_as_of(spark, d, at=at), duck(d), sql)
