"""Consecutive numbering of rows in a global order without a single-partition window.

The rows are range-partitioned on the order and sorted within each range;
``monotonically_increasing_id`` then numbers them inside each partition, and a
per-partition count (one row per partition, so bounded by the partition count)
gives each partition its starting number. The numbered rows are checkpointed
first so counting and numbering see the same materialised partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = spread.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), ROW_BITS)
    numbered = tagged.join(F.broadcast(before), "_pid").withColumn(
        name, F.coalesce(F.col("_before"), F.lit(0)) + local + F.lit(start))
    return numbered.drop("_pid", "_mid", "_before")
