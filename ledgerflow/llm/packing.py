"""Packing of tokenised documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows. A document longer than a
window fills whole ones first; its rest goes to the open window with the least
room that still holds it. When none does, the fullest window is closed, topped
up with the head of the waiting piece where that saves noticeable padding. At
the end of the partition the contents of the windows still open are joined
into full sequences, and what remains is cut at powers of two, lengths that
need no padding. Memory is a handful of windows, whatever the partition holds,
and nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerflow.llm.text import slices

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies, mapped back to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def byte_level_encoder(path: str):
    """An encoder with exactly the ids of the byte-level BPE tokenizer file at ``path``.

    Its merges are ranked by id, so the rank-based encoder gives the same ids
    several times faster. The name of a special token inside a text is that
    token, as it is for the file's own library.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=4)
def library_encoder(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text; one that the faster encoder cannot split, such as a million blanks, goes to the file's own library."""
    try:
        return byte_level_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(library_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)


class Windows:
    """Open windows of one task; ``add`` and ``close`` yield finished (sequence, offset, piece) triples."""

    def __init__(self, size: int, most: int, worth: int, first: int):
        self.size, self.most, self.worth, self.next = size, most, worth, first
        self.room: list[tuple[int, int]] = []
        self.held: dict[int, list] = {}

    def _open(self) -> int:
        self.next += 1
        return self.next - 1

    def _place(self, at: int, piece) -> None:
        room, key = self.room.pop(at)
        self.held[key].append(piece)
        insort(self.room, (room - piece[2], key))

    def _emit(self, at: int) -> Iterator[tuple]:
        _, key = self.room.pop(at)
        offset = 0
        for piece in self.held.pop(key):
            yield key, offset, piece
            offset += piece[2]

    def add(self, doc, tokens: int) -> Iterator[tuple]:
        """Place all tokens of a document. A piece is (doc, start, length)."""
        start = 0
        while tokens - start >= self.size:
            yield self._open(), 0, (doc, start, self.size)
            start += self.size
        while start < tokens:
            rest = tokens - start
            at = bisect_left(self.room, (rest, -1))
            if at < len(self.room):
                self._place(at, (doc, start, rest))
                start = tokens
                if self.room[0][0] == 0:
                    yield from self._emit(0)
            elif len(self.room) < self.most:
                key = self._open()
                self.held[key] = []
                insort(self.room, (self.size, key))
            else:
                if self.room[0][0] >= self.worth:
                    head = self.room[0][0]
                    self._place(0, (doc, start, head))
                    start += head
                yield from self._emit(0)

    def close(self) -> Iterator[tuple]:
        """Join what the open windows hold into full sequences, then into lengths that are powers of two."""
        pieces = [p for key in sorted(self.held) for p in self.held[key]]
        self.room, self.held = [], {}
        left = sum(p[2] for p in pieces)
        target, fill, key = 0, 0, 0
        for doc, start, length in pieces:
            while length:
                if fill == target:
                    key, fill = self._open(), 0
                    target = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                part = min(length, target - fill)
                yield key, fill, (doc, start, part)
                start, length, fill, left = start + part, length - part, fill + part, left - part


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, open_windows: int = 64,
                   least_cut: int = 16) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of ``size`` tokens; one row per piece.

    Every document is its token ids followed by ``end_id``; a null or empty
    text is that id alone. ``ids`` holds the piece's ids as little-endian
    unsigned 32-bit numbers. Within a sequence the offsets have no gaps.
    ``least_cut`` is the free room from which a closing window is topped up by
    cutting a document. Repeated rows are packed as often as they occur, an
    empty table gives no rows, and other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, open_windows, least_cut, TaskContext.get().partitionId() << 33)

        def table(placed: list[tuple]) -> pa.RecordBatch:
            doc, start, length = zip(*(p for _, _, p in placed))
            sequence, offset, _ = zip(*placed)
            return pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array([len(d[1]) for d in doc], pa.int64()), pa.array(sequence, pa.int64()),
                 pa.array(offset, pa.int64()),
                 pa.array([d[1][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in slices(batches, "text"):
            placed: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(tokenizer_file, text or ""), end_id).astype("<u4")
                placed += windows.add((doc_id, ids), len(ids))
            if placed:
                yield table(placed)
        if placed := list(windows.close()):
            yield table(placed)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(pack, SCHEMA)
