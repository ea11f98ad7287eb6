"""Topic-to-table ingestion with dead letters (one long-lived query per topic).

Each micro-batch decodes its records once, appends accepted rows (sorted by id)
to the typed table and rejected ones, with their reason, to the dead-letter
table. Both writes go to the batch's own partition, so a replayed batch is
harmless. Offsets grow within a topic partition, so the highest stored offset
of each partition tells redelivered records from new ones, however far one
partition lags behind another. These few marks are all the state there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import changes as ch
from ledgerflow.sinks.tables import write_batch
from ledgerflow.sources.tables import read_if_written
from ledgerflow.streaming.runner import foreach_batch, start

PARTITION = ["topic", "kafka_partition"]
OFFSETS = "_offsets"
OFFSETS_DDL = "topic string, kafka_partition int, stored long, batch_id long"


def ingest_columns(entity: str) -> list[str]:
    """Columns of an ingested table: row fields, ingest time, change kind, position."""
    return [*ch.ENTITY_FIELDS[entity], "kafka_timestamp", "op", "kafka_partition", "kafka_offset"]


def ingest_batch(batch: DataFrame, before: DataFrame, batch_id: int, entity: str, table_path: str,
                 dead_letter_path: str) -> None:
    """Decode one micro-batch once; write accepted rows and dead letters to its partition,
    then the highest offsets, given those ``before`` the batch."""
    # Empty records are kept for their offsets, so that the batch need not be read again for these.
    # Only dead letters store the payload, so that of other records is not cached.
    decoded = ch.decode(batch, entity, keep_empty=True).withColumns({
        "kafka_timestamp": F.current_timestamp(),
        "payload": F.when(F.col("reason").isNotNull(), F.col("payload"))}).persist()
    try:
        # Copies within the batch decode to identical rows and are removed here.
        write_batch(ch.accepted(decoded).select(*ingest_columns(entity)).distinct(), table_path,
                    batch_id, sort_by=["id"])
        write_batch(ch.rejected(decoded).filter(F.col("reason") != ch.EMPTY).distinct(), dead_letter_path, batch_id)
        after = before.unionByName(decoded.select(*PARTITION, F.col("kafka_offset").alias("stored"))).groupBy(
            *PARTITION).agg(F.max("stored").alias("stored"), F.lit(int(batch_id)).cast("long").alias("batch_id"))
        # Two slots in turn: a replayed batch still finds what was stored before it.
        after.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{OFFSETS}/slot={batch_id % 2}")
    finally:
        decoded.unpersist()


def stored_offsets(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    """(topic, kafka_partition, stored): the highest offsets stored before the batch.

    These few rows are held locally: Spark drops cached results that read files below
    a path it writes to, and would decode the batch again after the table's write.
    """
    marks = read_if_written(spark, f"{table_path}/{OFFSETS}/slot={(batch_id + 1) % 2}", OFFSETS_DDL)
    marks = spark.createDataFrame([], OFFSETS_DDL).limit(0) if marks is None else marks
    return spark.createDataFrame(marks.filter(F.col("batch_id") < batch_id).drop("batch_id").toArrow())


def start_ingest(stream: DataFrame, entity: str, table_path: str, dead_letter_path: str,
                 checkpoint: str, once: bool = False) -> StreamingQuery:
    """Start ingesting ``entity``'s topic from ``stream`` into ``table_path``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        before = stored_offsets(batch.sparkSession, table_path, batch_id)
        new = batch.join(F.broadcast(before), PARTITION, "left").filter(
            "stored IS NULL OR kafka_offset > stored").select(batch.columns)
        ingest_batch(new, before, batch_id, entity, table_path, dead_letter_path)

    # Message keys and arrival times are stored nowhere, so they are not read either.
    records = ch.topic_records(stream, entity).select(*ch.RECORD_KEY, "payload")
    return start(foreach_batch(records, each), checkpoint, once=once)
