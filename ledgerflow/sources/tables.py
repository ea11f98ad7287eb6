"""Batch readers for the stored tables of a tables folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet; other errors are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition a scan that yields fewer splits than the cluster has cores.

    A landed file with a single row group is read by one task; decoding its
    records is CPU-bound, so it is spread first. Scans of many files already
    have enough splits and pass through without a shuffle.
    """
    from ledgerflow.session import default_parallelism
    target = min_partitions or default_parallelism(df.sparkSession)
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    if target and current < target:
        return df.repartition(target)
    return df
