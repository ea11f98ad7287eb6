"""Intermediate tables in the shared checkpoint folder, and size-checked joins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import run_folder

# Rows of a few numbers each that may be sent to every executor (about 16 MB).
BROADCAST_ROWS = 500_000
# Bytes of rows that Spark hands to a Python worker at a time; the default of 64 MB is held several times over.
BATCH_BYTES = 4 << 20


def written(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then restart from the files when an executor is lost, and the
    rows are computed once.
    """
    path = run_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def small_or_shuffled(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if its row count allows; otherwise joins shuffle it."""
    return F.broadcast(table) if (table.count() if rows is None else rows) <= BROADCAST_ROWS else table


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine, or with the same shared folder, import this package from where it lies.

    Other clusters install the package on their workers. The session also hands
    them texts in small batches from here on, which bounds their memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
