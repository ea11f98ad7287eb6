"""Idempotent table writes for micro-batches and scheduled jobs.

A micro-batch may be replayed after a failure (``foreachBatch`` is
at-least-once), so each batch writes into its own ``batch_id`` partition with
dynamic partition overwrite: a replay replaces exactly what the failed attempt
wrote and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_if_written


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: list[str] | None = None) -> None:
    """Append one micro-batch as partition ``batch_id`` (replays overwrite it)."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Read a table written by ``write_batch``; an unwritten table reads empty."""
    if schema_ddl is None:
        return spark.read.parquet(path)
    table = read_if_written(spark, path)
    return spark.createDataFrame([], schema_ddl) if table is None else table
