"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["product_versions", "order_versions", "item_versions", "delete_requests",
          "daily_sales_stats", "schema_history", "migration_history", "cdc_messages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.quantize(decimal.Decimal("0.01")), "f"))
    if isinstance(v, float):
        return ("n", format(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01")), "f"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dict):
        return ("s", tuple(norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if v is None:
        return ("z", "")
    return ("t", str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
