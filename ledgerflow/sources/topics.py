"""Change topics as batch or streaming DataFrames with the landed-record schema.

``kafka`` reads a live broker (the connector jar must be on the classpath);
any file format reads a landed copy of the topic — a folder, or one file —
with the declared schema, so the same downstream code runs either way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import CDC_MESSAGES


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"))


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      topics: list[str] | None = None, options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None,
                      min_partitions: int | None = None, backlog: bool = True) -> DataFrame:
    """A streaming DataFrame of landed records.

    For ``fmt='kafka'``, ``source`` is the bootstrap servers and ``topics`` the
    subscription; the first start reads everything the topic holds, or only new
    records without ``backlog``, and the checkpoint decides every later start. For file formats ``source`` is a
    folder or a single file of landed records.

    ``min_partitions`` spreads each micro-batch over at least that many tasks:
    Kafka splits offset ranges, file sources repartition round-robin.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics or []))
                  .option("startingOffsets", "earliest" if backlog else "latest"))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        for k, v in opts.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())
    reader = spark.readStream.schema(CDC_MESSAGES).format(fmt)
    path = source
    if os.path.isfile(source):
        path, name = os.path.split(source)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in opts.items():
        reader = reader.option(k, v)
    df = reader.load(path)
    if min_partitions:
        df = df.repartition(min_partitions)
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    return df


def from_offsets(records: DataFrame, start: dict[int, int]) -> DataFrame:
    """Skip the backlog of a landed topic: keep records at or after each
    partition's start offset. Partitions not listed appeared later and are read
    from their beginning."""
    for partition, offset in sorted(start.items()):
        records = records.filter((F.col("kafka_partition") != int(partition)) | (F.col("kafka_offset") >= int(offset)))
    return records


def latest_offsets(records: DataFrame) -> DataFrame:
    """Per partition, the next offset after the newest landed record (where a
    consumer that skips the backlog starts)."""
    return records.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("start_offset"))
