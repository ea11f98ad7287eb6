"""Drawing documents that look like a target collection.

Every document is a bag of hashed words and word pairs. A bucket that is more
frequent in the target texts than in the corpus raises the weight of the
documents that use it. Documents are drawn without replacement by weight:
each gets its weight plus noise made from its id, and the highest scores win.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.radix_rank import radix_ranked
from ledgerflow.llm.text import slices, utf8

U32 = np.uint32
# Bytes of words: letters a-z, digits and everything outside ASCII; A-Z are read as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Words are hashed side by side up to this length in bytes, and one by one beyond it.
SIDE_BY_SIDE = 48


def crc_table() -> np.ndarray:
    """What each byte value does to a CRC-32 register."""
    table = np.arange(256, dtype=U32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ U32(0xEDB88320), table >> 1)
    return table


STEP = crc_table()


def crc32_from(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, continuing from the checksums in ``state``."""
    register, at, active = ~state, starts.copy(), np.flatnonzero(starts < ends)
    for _ in range(SIDE_BY_SIDE):
        if not len(active):
            break
        old = register[active]
        register[active] = STEP[(old ^ data[at[active]]) & 255] ^ (old >> 8)
        at[active] += 1
        active = active[at[active] < ends[active]]
    crc = ~register
    for i in active:
        crc[i] = zlib.crc32(data[at[i]:ends[i]], int(crc[i]))
    return crc


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a string column, the row of each, and words per row."""
    data, offsets = utf8(column)
    data, inside = LOWER[data], IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    single = crc32_from(np.zeros(len(starts), U32), data, starts, ends)
    pairs = np.flatnonzero(rows[1:] == rows[:-1])
    spaced = ~single[pairs]
    spaced = ~(STEP[(spaced ^ U32(32)) & 255] ^ (spaced >> 8))
    double = crc32_from(spaced, data, starts[pairs + 1], ends[pairs + 1])
    return (np.concatenate([single, double]) % U32(buckets), np.concatenate([rows, rows[pairs]]),
            np.bincount(rows, minlength=len(column)))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; one row per task and bucket is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(batch.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = texts.selectExpr("cast(text as string) text").mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more frequent it is in the target, smoothed by one count each."""
    size = len(corpus)
    corpus_all, target_all = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_all / ((s + 1.0) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Words, features and mean gain of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, rows, words = features(batch.column("text"), len(gains))
            n = np.bincount(rows, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, rows, gains[found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, n, total // np.maximum(n, 1)))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate made from the id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             seed: int = 7, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the ``target`` texts.

    Returns every document with ``n_features``, ``weight``, ``score`` and its
    ``rank`` among the drawn ones, null for the others. Only documents of at
    least ``least_words`` words take part; equal scores go by the smaller id.

    A null or empty text has no features and weight 0. Rows with repeated ids
    get a rank each, null ids come last among equals, an empty table gives no
    rows, and other columns are ignored. Ids lie less than 2**63 apart.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    takes_part = F.col("n_words") >= least_words
    # The gains and the noise are bounded, so that no score can exceed this.
    most = int(gains.max()) + 30_000
    keyed = scored.select("doc_id", "n_features", "weight", "score", takes_part.alias("_in"),
                          F.when(takes_part, most - F.col("score")).otherwise(most - int(gains.min()) + 10_000).alias("_below"))
    ids = docs.agg(F.min(F.col("doc_id").cast("long")).alias("low"), F.max(F.col("doc_id").cast("long")).alias("high")).first()
    low, high = ids.low or 0, ids.high or 0
    keyed = keyed.withColumn("_id", F.coalesce(F.col("doc_id") - F.lit(low), F.lit(high - low + 1)))
    ranked = radix_ranked(spark, keyed, ["_below", "_id"])
    drawn = percent * ranked.where("_in").count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("_in") & (F.col("position") < drawn), F.col("position") + 1).alias("rank"))
