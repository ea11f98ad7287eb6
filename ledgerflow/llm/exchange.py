"""Exchange of hashed text elements by hash range, in packed parcels instead of single rows.

A parcel holds the elements of one hash range from a few megabytes of text.
Numbers are stored by byte position, so the shuffle's compression removes the
bytes that hardly vary. All parcels of a range meet in one task, a range at a
time; ranges are chosen so that each holds about half a million elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.text import U64, release

PARCEL = "bucket long, hashes binary, docs binary, marks binary"
RANGE = 1 << 19
TEXT = 4 << 20


def _packed(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(raw: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(raw, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def parcels(hashes: np.ndarray, docs: np.ndarray, marks: np.ndarray, buckets: int,
            answered: bool = False) -> pa.RecordBatch:
    """Pack elements sorted by hash; ``answered`` ones only pass through to the other side."""
    bucket = ((hashes >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)
    edges = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(hashes)] if len(hashes) else [0]
    spans = list(zip(edges[:-1], edges[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(-1 - bucket[a] if answered else bucket[a]) for a, _ in spans], pa.int64()),
         pa.array([_packed(hashes[a:b]) for a, b in spans], pa.binary()),
         pa.array([_packed(docs[a:b].astype(np.int64)) for a, b in spans], pa.binary()),
         pa.array([_packed(marks[a:b].astype(np.uint32)) for a, b in spans], pa.binary())],
        names=["bucket", "hashes", "docs", "marks"])


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal keys, from batches sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = np.array([table[k].to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        for start, end in zip(edges[:-1], edges[1:]):
            key = tuple(columns[:, start])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """(answered, hashes, docs, marks) of one hash range after the other, sorted by hash."""
    for table in runs(batches, ["bucket"]):
        hashes, docs, marks = (np.concatenate([_unpacked(raw, kind) for raw in table[name].to_pylist()]) for name, kind
                               in (("hashes", U64), ("docs", np.int64), ("marks", np.uint32)))
        order = np.argsort(hashes, kind="stable")
        yield table["bucket"][0].as_py() < 0, hashes[order], docs[order], marks[order]
    release()


def by_range(dealt: DataFrame) -> DataFrame:
    """Bring the parcels of each hash range together."""
    return dealt.repartition("bucket").sortWithinPartitions("bucket")
