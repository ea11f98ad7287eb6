"""Removal of passages that an earlier document already holds, by looking up word windows.

Every run of ``window`` words is indexed by hash range, with the smallest doc_id
in which it starts. A window that starts in an earlier document is a hit, and
hits that touch or overlap are merged into the spans to remove. No text is
matched greedily against reference blocks: the lookup finds exactly the windows
in question, wherever in the corpus they occur first, in one exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import PARCEL, RANGE, TEXT, by_range, opened, parcels
from ledgerflow.llm.tables import small_or_shuffled, written
from ledgerflow.llm.text import U64, mix, slices, split_words, window_hashes

NO_ID = (1 << 63) - 1


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)])


def _windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, doc_id and word position of every window of the batch."""
    words = split_words(batch.column("text"))
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    hashes = window_hashes(words.hashes, window)
    at = np.flatnonzero(row[:len(hashes)] == row[window - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[at], batch.column("doc_id").to_numpy()[row[at]], at - words.first[row[at]]


def repeated_spans(spark: SparkSession, texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, starts, ends): the repeated spans of each document, as word positions with exclusive ends."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // (6 * RANGE)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT):
            hashes, docs, at = (np.concatenate(parts) for parts in zip(
                *(_windows(part, window) for part in slices(iter([batch]), "text"))))
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            hashes, docs, at = hashes[order], docs[order], at[order]
            starts = _starts(hashes)
            earliest = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs))))
            # Only a window's earliest document in this parcel can be its first one anywhere.
            later = docs > earliest
            yield parcels(hashes[~later], docs[~later], at[~later], buckets)
            yield parcels(hashes[later], docs[later], at[later], buckets, answered=True)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for answered, hashes, docs, at in opened(batches):
            if not answered:
                starts = _starts(hashes)
                earliest = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.append(starts, len(docs))))
                docs, at = docs[docs > earliest], at[docs > earliest]
            place = mix(docs.astype(U64))
            order = np.argsort(place, kind="stable")
            yield parcels(place[order], docs[order], at[order], 1 + buckets // 8)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, docs, at in opened(batches):
            order = np.lexsort((at, docs))
            docs, at = docs[order], at[order].astype(np.int64)
            new = np.concatenate(([True], docs[1:] != docs[:-1]))
            opens = np.flatnonzero(new | np.concatenate(([True], np.diff(at) > window)))
            starts, ends = at[opens], at[np.append(opens[1:] - 1, len(at) - 1)] + window
            offsets = np.append(np.flatnonzero(new[opens]), len(opens)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[new]), pa.ListArray.from_arrays(offsets, pa.array(starts.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32)))], names=["doc_id", "starts", "ends"])

    found = by_range(texts.mapInArrow(deal, PARCEL)).mapInArrow(look_up, PARCEL)
    return by_range(found).mapInArrow(parse, "doc_id long, starts array<int>, ends array<int>")


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and text of every row of docs (doc_id, text).

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller doc_id, judged on the texts as given. ``text`` is
    the remaining words joined by single spaces, empty for a null text. Rows
    with the same doc_id never repeat each other; a null doc_id is larger than
    all others.
    """
    texts = docs.selectExpr(f"coalesce(cast(doc_id as long), {NO_ID}) doc_id", "cast(text as string) text")
    spans = written(spark, repeated_spans(spark, texts, window), "spans")
    spans = small_or_shuffled(spans, spans.agg(F.sum(1 + F.size("starts"))).first()[0] or 0)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                words = (text or "").encode().split()
                stay = np.ones(len(words), bool)
                for start, end in zip(starts or (), ends or ()):
                    stay[start:end] = False
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(compress(words, stay) if starts else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return texts.join(spans, "doc_id", "left").mapInArrow(
        strip, "doc_id long, n_words long, n_removed long, text string").withColumn(
        "doc_id", F.expr(f"nullif(doc_id, {NO_ID})"))
