"""Vectorised word splitting and hashing over Arrow string columns.

Words are runs of bytes other than ASCII white space (space, tab, newline,
vertical tab, form feed, carriage return). Hashes are 64-bit: a polynomial
over table-mixed symbols, read off prefix sums, followed by a finaliser. They
are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


SYMBOL_VALUES = mix(np.arange(1, 257, dtype=U64) * _BASE)
_LOWERED = SYMBOL_VALUES.copy()
_LOWERED[65:91] = SYMBOL_VALUES[97:123]


def _power(kind: str, n: int) -> np.ndarray:
    """base**i (or its inverse) for i < n, modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if kind == "up" else _BASE_INVERSE, U64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=U64)
    return _powers[kind][:n]


class Spans:
    """Hashes of any spans of one symbol sequence, equal for equal symbol runs anywhere."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, U64)
        np.cumsum(symbols * _power("up", len(symbols)), dtype=U64, out=self.sums[1:])
        self.inverse = _power("down", len(symbols) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(U64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; the caller leaves out runs that cross documents."""
    if len(words) < size:
        return np.zeros(0, U64)
    starts = np.arange(len(words) - size + 1)
    return Spans(words).hashes(starts, starts + size)


@dataclass
class Words:
    """Words of several documents: hashes, byte spans, and where each document's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and each row's offsets in them; null rows are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of a string column; ``lower`` treats A-Z as a-z."""
    data, offsets = utf8(column)
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    hashes = Spans((_LOWERED if lower else SYMBOL_VALUES)[data]).hashes(starts, ends)
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))


def release() -> None:
    """Give freed memory back to the system, so that idle workers do not hold on to their peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most about ``most`` bytes of text, or one row.

    Keeps the working memory of the vectorised steps bounded when documents are long.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        if len(offsets) > 1 and offsets[-1] > most:
            release()


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark longs."""
    return x.view(np.int64)
