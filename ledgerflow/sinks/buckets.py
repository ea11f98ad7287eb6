"""State tables of which a change rewrites only the parts it touches.

Rows lie in buckets of neighbouring keys. Surrogate ids grow with time, so that
recent changes fall into few buckets and old ones stay as they are. A changed
bucket is written anew beside its present content, in the other of two slots,
and a small list of the slots in use then makes the change visible. Until the
next change the earlier content is still there: a batch that is run again
starts from what it found the first time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_if_written

IN_USE_DDL = "bucket int, slot int, batch long"


@dataclass(frozen=True)
class StateTable:
    """A state table at ``root`` with the columns ``ddl``, kept in buckets of ``span`` consecutive values of ``key``."""

    root: str
    ddl: str
    key: str = "id"
    span: int = 1 << 16
    buckets: int = 1024

    def bucket(self, key: Column | None = None) -> Column:
        """The bucket of a key; far apart keys may share one, which bounds their number. Null keys are in the first."""
        key = F.coalesce(F.col(self.key) if key is None else key, F.lit(0))
        return F.pmod(F.floor(key / self.span), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str | None = None) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return sorted(r.bucket for r in rows.select(self.bucket(F.col(key or self.key)).alias("bucket")).distinct().collect())

    def _in_use(self, spark: SparkSession, before: int | None) -> tuple[int, int, dict[int, int]]:
        """The newest batch (before ``before``), which of the two lists holds it, and the slot of each bucket."""
        newest = (-1, 1, {})
        for turn in (0, 1):
            listed = read_if_written(spark, f"{self.root}/in_use/turn={turn}", IN_USE_DDL)
            rows = listed.collect() if listed is not None else []
            if rows and rows[0].batch > newest[0] and (before is None or rows[0].batch < before):
                newest = (rows[0].batch, turn, {r.bucket: r.slot for r in rows if r.bucket is not None})
        return newest

    def last_batch(self, spark: SparkSession) -> int:
        """The newest batch whose changes are visible, or -1."""
        return self._in_use(spark, None)[0]

    def read(self, spark: SparkSession, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of all or of the given buckets, as they were before batch ``before`` if that is given."""
        slots = self._in_use(spark, before)[2]
        wanted = [[b for b, s in slots.items() if s == slot and (buckets is None or b in buckets)] for slot in (0, 1)]
        if not any(wanted):
            return spark.createDataFrame([], self.ddl)
        rows = spark.read.schema(f"{self.ddl}, is_mark boolean, slot int, bucket int").parquet(f"{self.root}/rows")
        used = F.lit(False)
        for slot, some in enumerate(wanted):
            used = used | ((F.col("slot") == slot) & F.col("bucket").isin(some)) if some else used
        return rows.where(used & F.col("is_mark").isNull()).drop("is_mark", "slot", "bucket")

    def replace(self, rows: DataFrame, buckets: list[int], batch: int) -> None:
        """Make ``rows`` the whole content of ``buckets``; the other buckets are not touched."""
        spark = rows.sparkSession
        _, turn, slots = self._in_use(spark, batch)
        new = {b: 1 - slots.get(b, 1) for b in buckets}
        if new:
            # A mark keeps the place of a bucket that has become empty.
            marks = spark.createDataFrame([(b, True) for b in buckets], "bucket int, is_mark boolean")
            placed = rows.withColumn("bucket", self.bucket()).unionByName(marks, allowMissingColumns=True)
            second = [b for b, slot in new.items() if slot]
            (placed.withColumn("slot", F.col("bucket").isin(second).cast("int") if second else F.lit(0))
             .repartition("bucket").sortWithinPartitions("bucket", self.key).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("slot", "bucket").parquet(f"{self.root}/rows"))
        listed = [(None, None, int(batch)), *((b, s, int(batch)) for b, s in (slots | new).items())]
        spark.createDataFrame(listed, IN_USE_DDL).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/in_use/turn={1 - turn}")

    def delete(self, keys: DataFrame, key: str | None = None) -> None:
        """Remove the rows whose key is among the column ``key`` of ``keys``."""
        spark, key = keys.sparkSession, key or self.key
        buckets = self.touched(keys, key)
        gone = keys.select(F.col(key).alias(self.key)).distinct()
        self.replace(self.read(spark, buckets).join(gone, self.key, "left_anti"), buckets, self.last_batch(spark) + 1)
