"""Joins of a large table against a key set when some keys may be very hot.

A plain shuffle join sends every row of a hot key to one task. Here only the
hot keys are salted: their rows on the large side get a salt from a hash of
one of their own columns, and each hot key in the key set is repeated once
per salt value, so a hot key's rows spread over ``salts`` tasks while every
large row still meets exactly one copy of its key. Cold keys keep salt 0 and
are not repeated, so the key set does not grow with the salt factor.

Hot keys are the values carried by at least ``HOT_ROWS`` rows. There can be
at most rows / ``HOT_ROWS`` of them, so the hot set is small at any data size
and is broadcast. Which keys count as hot only changes how rows are spread,
never the result, so hotness may be measured on any table with the same key
distribution (for example one key column of a stored version table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
HOT_ROWS = 1 << 20


def hot_keys(rows: DataFrame, on: str, min_rows: int = HOT_ROWS) -> DataFrame:
    """Values of ``on`` carried by at least ``min_rows`` rows (combined map-side)."""
    counts = rows.select(on).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(min_rows)).select(on)


def salted_join(large: DataFrame, keys: DataFrame, on: str, how: str, salt_from: str,
                hot: DataFrame | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``large.join(keys, on, how)`` with the ``hot`` values of ``on`` spread over tasks.

    ``keys`` and ``hot`` must hold each value of ``on`` at most once (key sets,
    ``keys`` possibly with flag columns, as ``hot_keys`` returns); ``salt_from`` is a column of ``large`` whose hash picks
    a hot row's salt. Without ``hot`` this is a plain join (adaptive execution
    still splits skewed partitions). Supports inner, left, left_semi and
    left_anti joins; the result has ``large``'s columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    extra = [c for c in keys.columns if c not in large.columns] if how in ("inner", "left") else []
    if hot is None:
        return large.join(keys, on, how).select(*large.columns, *extra)
    flag = F.broadcast(hot.select(on).withColumn("_hot", F.lit(True)))
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    salted_large = (large.join(flag, on, "left")
                    .withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)))
                                .otherwise(F.lit(0).cast("long")))
                    .drop("_hot"))
    spread_keys = (keys.join(flag, on, "left")
                   .withColumn("_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0).cast("long"),
                                                                            F.lit(salts - 1).cast("long")))
                                                  .otherwise(F.array(F.lit(0).cast("long")))))
                   .drop("_hot"))
    joined = salted_large.join(spread_keys, [on, "_salt"], how)
    return joined.select(*large.columns, *extra)
