"""Accounting for every landed change record in what ingestion wrote.

Landed records, stored rows and dead letters are reduced to their position and
counted in one aggregation, so no payload crosses the shuffle and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import changes as ch


def record_outcomes(messages: DataFrame, stored: DataFrame, dead: DataFrame) -> DataFrame:
    """Per record position: how often it landed, whether it is empty, and how often
    it is ``stored`` and among the ``dead`` letters (both need the position columns)."""
    def marked(rows: DataFrame, landed: int, is_stored: int, is_rejected: int, empty) -> DataFrame:
        return rows.select(*ch.RECORD_KEY, F.lit(landed).alias("landed"), F.lit(is_stored).alias("stored"),
                           F.lit(is_rejected).alias("rejected"), empty.alias("empty"))

    ours = messages.filter(F.col("topic").isin(*ch.ENTITY_TOPICS.values()))
    rows = (marked(ours, 1, 0, 0, ch.is_empty(F.col("payload")))
            .unionByName(marked(stored, 0, 1, 0, F.lit(False))).unionByName(marked(dead, 0, 0, 1, F.lit(False))))
    return rows.groupBy(*ch.RECORD_KEY).agg(
        F.sum("landed").alias("landed"), F.sum("stored").alias("stored"),
        F.sum("rejected").alias("rejected"), F.max("empty").alias("empty"))


def partition_totals(outcomes: DataFrame) -> DataFrame:
    """Per topic partition: its offsets, copies and gaps, and how many records were
    stored, rejected or skipped."""
    def how_many(condition):
        return F.count(F.when(condition, F.lit(1)))

    return outcomes.filter("landed > 0").groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), (F.sum("landed") - F.count(F.lit(1))).alias("copies"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        how_many(F.col("stored") > 0).alias("stored"), how_many(F.col("rejected") > 0).alias("rejected"),
        how_many(F.col("empty")).alias("skipped"))


def misplaced_records(outcomes: DataFrame) -> DataFrame:
    """Records that ingestion lost, wrote more than once, or wrote although they are empty or never landed."""
    due = F.when((F.col("landed") > 0) & ~F.col("empty"), 1).otherwise(0)
    return outcomes.filter(F.col("stored") + F.col("rejected") != due).select(
        *ch.RECORD_KEY, "landed", "stored", "rejected")
