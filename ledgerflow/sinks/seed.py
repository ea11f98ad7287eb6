"""Inserting literal rows the way the operational database would.

Rows arrive without ids or times; the table defaults fill what is missing
(status 'pending', quantity 1, created and updated now), surrogate ids
continue above the largest stored id in the order the rows are given, and
the result is appended in id order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_instant
from ledgerflow.operators.sequence import number_rows

# Column defaults of the operational tables.
DEFAULTS = {
    "orders": {"status": F.lit("pending")},
    "order_items": {"quantity": F.lit(1).cast("long")},
}
TIME_COLUMNS = ["created_at", "updated_at"]


def with_defaults(rows: DataFrame, table: str, now: Column) -> DataFrame:
    """Fill columns a row did not give (``_has_<col>`` false or the column
    absent) with their defaults; explicit NULLs are left as they are."""
    defaults = {**DEFAULTS.get(table, {}), **{c: now for c in TIME_COLUMNS}}
    fills = {}
    for c, v in defaults.items():
        if c not in rows.columns:
            fills[c] = v
        elif f"_has_{c}" in rows.columns:
            fills[c] = F.when(F.col(f"_has_{c}"), F.col(c)).otherwise(v)
    out = rows.withColumns(fills) if fills else rows
    return out.drop(*[c for c in out.columns if c.startswith("_has_")])


def with_new_ids(rows: DataFrame, max_existing: int, order_col: str = "_pos") -> DataFrame:
    """Ids ``max_existing + 1, +2, ...`` following ``order_col``."""
    numbered = number_rows(rows, [F.col(order_col)], name="_rank")
    return numbered.withColumn("id", (F.lit(max_existing) + F.col("_rank")).cast("long")).drop("_rank")


def insert_rows(spark: SparkSession, table: str, rows: list[dict], existing: DataFrame,
                now: dt.datetime | str | None = None) -> DataFrame:
    """The stored rows of ``existing`` plus ``rows`` with defaults and new ids."""
    cols = sorted({k for r in rows for k in r})
    flags = [f"_has_{c}" for c in cols]
    given = spark.createDataFrame(
        [tuple([i] + [r.get(c) for c in cols] + [c in r for c in cols]) for i, r in enumerate(rows)],
        ["_pos", *cols, *flags])
    filled = with_defaults(given, table, as_instant(now))
    top = existing.agg(F.max("id").alias("m")).first()["m"] or 0
    fresh = with_new_ids(filled, int(top))
    return existing.unionByName(fresh.select(*[F.col(c).cast(existing.schema[c].dataType)
                                               for c in existing.columns]))
