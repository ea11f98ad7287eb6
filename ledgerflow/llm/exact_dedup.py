"""Exact duplicates, with frequent texts split off before the shuffle.

Texts are compared by the SHA-256 of their bytes after lower-casing A-Z. A
frequent-items sketch (Misra-Gries with bounded counters, combined map-side)
names the digests that may hold a large share of the rows. Their surviving row
and size are computed exactly with a map-side combined aggregation and
broadcast, so their copies never meet in one task. All other digests are small
groups by the sketch's guarantee and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Counters of the sketch: a digest outside it has at most about 1/3000 of all rows.
TRACKED, REPORTED = 4096, 1000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII texts take the fast built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays; among repeated rows of
    that id, exactly one. A null text counts as empty, a null id as the
    smallest. An empty table gives an empty result.
    """
    text = lower_ascii(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    digests = written(spark, docs.select(
        F.col(id_column).alias("doc_id"), F.sha2(text, 256).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "digests")

    frequent = digests.agg(F.expr(f"approx_top_k(digest, {REPORTED}, {TRACKED})").alias("top")) \
        .select(F.explode("top").alias("top")).where("top.count > 1").select(F.col("top.item").alias("digest"))
    last = F.max(F.struct("doc_id", "row"))
    winners = digests.join(F.broadcast(frequent), "digest", "left_semi") \
        .groupBy("digest").agg(last.alias("last"), F.count("*").alias("size"))

    tagged = digests.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    rest = tagged.where("size IS NULL").select(
        "doc_id", "digest", "row", last.over(same).alias("last"), F.count("*").over(same).alias("size"))
    return tagged.where("size IS NOT NULL").select(rest.columns).unionByName(rest).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("last.row")).alias("kept"), F.col("digest").alias("text_sha256"))
