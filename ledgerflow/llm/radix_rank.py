"""Ranking all rows of a table by a radix sort over several keys.

The sort goes from the least significant digit to the most significant one. A
pass counts the rows per digit and block of consecutive positions. Running sums
over these counts give each (digit, block) its first destination, and the rows
follow from there in their present order, so that earlier passes survive. Each
pass moves the rows once, spread over digits and blocks; ties, however many, never meet in
one task beyond the size of a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

DIGIT_BITS = 16
# Rows of consecutive positions that are counted together.
BLOCK = 1 << 20


def radix_ranked(spark: SparkSession, rows: DataFrame, keys: list[str], block: int = BLOCK) -> DataFrame:
    """Add ``position`` (0, 1, 2, ...): the place of each row in ascending order of ``keys``.

    ``keys`` are columns of longs from 0 on, never null, the most significant
    first. Rows that agree in all of them are placed in any order.
    """
    table = written(spark, rows.withColumn("position", F.monotonically_increasing_id()), "radix")
    tops = table.agg(*[F.max(k).alias(k) for k in keys]).first()
    # The first positions have gaps: they name the task that wrote the row in their upper bits.
    part = F.shiftright("position", 33)
    for key in reversed(keys):
        for shift in range(0, max((tops[key] or 0).bit_length(), 1), DIGIT_BITS):
            digit = F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
            table = written(spark, counting_pass(table.withColumns({"_digit": digit, "_block": part})), "radix")
            part = F.floor(F.col("position") / block)
    return table


def counting_pass(table: DataFrame) -> DataFrame:
    """Move every row to its place by ``_digit``, keeping the order of rows with the same digit."""
    counts = table.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    # At most 65,536 rows, one per digit.
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(
        "_digit", F.coalesce(F.sum("_n").over(Window.orderBy("_digit").rowsBetween(*earlier)), F.lit(0)).alias("_first"))
    blocks = counts.select("_digit", "_block", F.coalesce(F.sum("_n").over(
        Window.partitionBy("_digit").orderBy("_block").rowsBetween(*earlier)), F.lit(0)).alias("_before"))
    starts = blocks.join(F.broadcast(digits), "_digit").select(
        "_digit", "_block", (F.col("_first") + F.col("_before")).alias("_start"))
    here = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("position")) - 1
    return table.withColumn("_here", here).join(starts, ["_digit", "_block"]).withColumn(
        "position", F.col("_start") + F.col("_here")).drop("_digit", "_block", "_here", "_start")
