"""Small tables replaced as a whole: numbered version folders plus a commit log.

Used for tables that are rewritten together (the daily summary, current-state
tables after deletes). A writer puts the new content in ``v=<n>`` and then
appends ``n`` to ``_commits``; readers take the highest committed version, so
a failed write is never seen and a rerun simply commits another version with
the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_if_written

COMMITS = "_commits"


def last_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version number, or None."""
    log = read_if_written(spark, f"{root}/{COMMITS}")
    row = log.agg(F.max("batch_id").alias("v")).first() if log is not None else None
    return int(row["v"]) if row and row["v"] is not None else None


def read_current(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """The newest committed version (empty before the first)."""
    v = last_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(f"{root}/v={v}")


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next version (or ``version``) and commit it."""
    spark = df.sparkSession
    v = version if version is not None else (last_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{root}/v={v}")
    spark.createDataFrame([(int(v),)], "batch_id long").write.mode("append").parquet(f"{root}/{COMMITS}")
    return v
