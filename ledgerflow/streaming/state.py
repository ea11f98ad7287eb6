"""Current-state tables kept up to date from micro-batches, merge-on-read.

Parquet has no MERGE, and rewriting the whole state for every micro-batch
would cost the size of the state each time. Instead each micro-batch appends
only its net changes (one row per touched id, deletes as tombstones) as the
partition ``deltas/batch_id=<n>``, then records ``n`` in a commit log. The
current state is the latest change per id over the last compacted snapshot
plus the committed deltas after it, one aggregation on read. Every
``compact_every`` batches the state is folded into a new snapshot version so
reads stay bounded.

Replays are harmless: a batch id already committed is skipped, an uncommitted
one overwrites its own delta partition, and a change only wins over an
older offset. Readers pin the commit they started from, so a reader never
sees half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import changes as ch
from ledgerflow.sources.tables import read_if_written

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"
DEFAULT_COMPACT_EVERY = 20

STATE_DDL = {
    "order_items": ("id long, order_id long, product_id long, quantity long, price decimal(15,2), "
                    "cost_price decimal(15,2), created_at timestamp, updated_at timestamp, "
                    "kafka_partition int, kafka_offset long"),
    "orders": ("id long, customer_name string, status string, total_amount decimal(15,2), "
               "created_at timestamp, updated_at timestamp, kafka_partition int, kafka_offset long"),
    "products": ("id long, name string, description string, price decimal(15,2), "
                 "cost_price decimal(15,2), created_at timestamp, updated_at timestamp, "
                 "kafka_partition int, kafka_offset long"),
}


def state_ddl(entity: str) -> str:
    """Schema of an entity's state table."""
    return STATE_DDL[entity]


def _max_logged(spark: SparkSession, path: str) -> int | None:
    log = read_if_written(spark, path)
    row = log.agg(F.max("batch_id").alias("b")).first() if log is not None else None
    return int(row["b"]) if row and row["b"] is not None else None


def last_committed(spark: SparkSession, root: str) -> int | None:
    """Newest committed batch id of a state table, or None."""
    return _max_logged(spark, f"{root}/{COMMITS}")


def _log(spark: SparkSession, path: str, batch_id: int) -> None:
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(path)


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record a batch id as committed."""
    _log(spark, f"{root}/{COMMITS}", batch_id)


def net_changes(decoded_ok: DataFrame, fields: list[str]) -> DataFrame:
    """Per id in a batch, its highest-offset accepted record, deletes included."""
    rest = [f for f in fields if f != "id"]
    best = decoded_ok.groupBy("id").agg(F.max_by(
        F.struct("op", *rest, "kafka_partition", "kafka_offset"), "kafka_offset").alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in
                               ["op", *rest, "kafka_partition", "kafka_offset"]])


def _latest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The newest change per id, deletes included."""
    rest = ["op", *[c for c in columns if c != "id"]]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*rest), "kafka_offset").alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def _snapshot_at_or_before(spark: SparkSession, root: str, last: int) -> int | None:
    log = read_if_written(spark, f"{root}/{SNAPSHOTS}")
    row = log.filter(F.col("batch_id") <= last).agg(F.max("batch_id").alias("b")).first() if log is not None else None
    return int(row["b"]) if row and row["b"] is not None else None


def _latest_changes(spark: SparkSession, root: str, schema_ddl: str, last: int | None) -> DataFrame:
    """The newest change per id up to a committed batch, over the last snapshot and the deltas after it."""
    kept_ddl = f"op string, {schema_ddl}"
    empty = spark.createDataFrame([], kept_ddl)
    if last is None or last < 0:
        return empty
    version = _snapshot_at_or_before(spark, root, last)
    snapshot = empty if version is None else spark.read.schema(kept_ddl).parquet(f"{root}/snapshot/v={version}")
    # Without any delta, every committed batch so far was empty for this table.
    deltas = read_if_written(spark, f"{root}/deltas", f"{kept_ddl}, batch_id long")
    if deltas is not None:
        after = -1 if version is None else version
        snapshot = snapshot.unionByName(deltas.filter(
            (F.col("batch_id") > after) & (F.col("batch_id") <= last)).drop("batch_id"))
    return _latest(snapshot, [c for c in empty.columns if c != "op"])


def read_state(spark: SparkSession, root: str, schema_ddl: str, upto: int | None = None) -> DataFrame:
    """The state as of the newest commit at the time of the call, or as of batch
    ``upto`` when given (empty before the first commit)."""
    last = last_committed(spark, root)
    if last is not None and upto is not None:
        last = min(last, upto)
    return _latest_changes(spark, root, schema_ddl, last).filter("op IS DISTINCT FROM 'd'").drop("op")


def compact(spark: SparkSession, root: str, schema_ddl: str, batch_id: int) -> None:
    """Fold the committed deltas into a new snapshot version.

    Deleted ids keep their last offset there, so a redelivered older record
    cannot bring them back.
    """
    changes = _latest_changes(spark, root, schema_ddl, last_committed(spark, root))
    changes.write.mode("overwrite").parquet(f"{root}/snapshot/v={batch_id}")
    _log(spark, f"{root}/{SNAPSHOTS}", batch_id)


def upsert_batch(batch: DataFrame, batch_id: int, entity: str, root: str,
                 compact_every: int = DEFAULT_COMPACT_EVERY) -> bool:
    """Apply one micro-batch of ``entity`` records to the state at ``root``.

    Returns False when the batch was already committed.
    """
    spark = batch.sparkSession
    done = last_committed(spark, root)
    if done is not None and batch_id <= done:
        return False
    fields = ch.ENTITY_FIELDS[entity]
    changes = net_changes(ch.accepted(ch.decode(ch.topic_records(batch, entity), entity)), fields)
    (changes.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .sortWithinPartitions("id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/deltas"))
    commit(spark, root, batch_id)
    snap = _max_logged(spark, f"{root}/{SNAPSHOTS}")
    if batch_id - (snap if snap is not None else -1) >= compact_every:
        compact(spark, root, state_ddl(entity), batch_id)
    return True
