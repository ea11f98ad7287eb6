"""SentencePiece models on the tokenizers library.

The model file is parsed here and rebuilt: its normaliser, the metaspace mark
for blanks, its piece scores as unigram weights or merge ranks, and the byte
pieces for characters without a piece. Texts are cut before blanks, which no
piece crosses, so each distinct word is encoded once per batch. Words are
encoded on the thread of their task: Spark already keeps every core busy, and a
pool of threads takes about twice the processor time. The first text of each
batch is also encoded by the original library, and any difference stops the job.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.text import slices

BLANK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
REMEMBERED = 100_000


def fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield key >> 3, raw[at:at + size]
            at += size


class Codec:
    """Encoder and decoder with the ids of a SentencePiece model file."""

    def __init__(self, path: str):
        from tokenizers import models
        with open(path, "rb") as file:
            raw = file.read()
        self.path = path
        message = list(fields(raw))
        pieces = [dict(fields(value)) for number, value in message if number == 1]
        trainer = dict(fields(next((v for n, v in message if n == 2), b"")))
        normalizer = dict(fields(next((v for n, v in message if n == 3), b"")))
        self.names = [p[1].decode() for p in pieces]
        scores = [struct.unpack("<f", p[2])[0] if 2 in p else 0.0 for p in pieces]
        kinds = [p.get(3, NORMAL) for p in pieces]
        unknown = kinds.index(UNKNOWN)
        self.prefix = bool(normalizer.get(3, 1))
        self.squeeze = bool(normalizer.get(4, 1))
        self.charsmap = normalizer.get(2, b"")
        byte_fallback = BYTE in kinds
        ids = {name: i for i, name in enumerate(self.names)}
        if trainer.get(3, 1) == 2:
            usable = {n: i for i, (n, k) in enumerate(zip(self.names, kinds)) if k in (NORMAL, USER)}
            merges = [(scores[i], i, usable[n[:cut]], usable[n[cut:]], n[:cut], n[cut:]) for n, i in usable.items()
                      for cut in range(1, len(n)) if n[:cut] in usable and n[cut:] in usable]
            merges.sort(key=lambda m: (-m[0], m[1], m[2], m[3]))
            self.model = models.BPE(ids, [m[4:] for m in merges], unk_token=self.names[unknown], fuse_unk=True,
                                    byte_fallback=byte_fallback)
        else:
            self.model = models.Unigram(list(zip(self.names, scores)), unknown, byte_fallback)
        self.crossed = any(re.search(f"[^{BLANK}]{BLANK}", n) for n, k in zip(self.names, kinds) if k in (NORMAL, USER))
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.known: dict[str, np.ndarray] = {}
        self.bytes = [bytes([int(n[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else
                      b" \xe2\x81\x87 " if k == UNKNOWN else n.replace(BLANK, " ").encode()
                      for n, k in zip(self.names, kinds)]

    def normalize(self, text: str) -> str:
        """The text as the model sees it, blanks marked."""
        if self.charsmap:
            from tokenizers import normalizers
            text = normalizers.Precompiled(self.charsmap).normalize_str(text)
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return ((" " if self.prefix and text else "") + text).replace(" ", BLANK)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [[t] if self.crossed and t else self.words.findall(t) for t in map(self.normalize, texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(chain.from_iterable(split)) - self.known.keys():
            self.known[word] = np.array([piece.id for piece in self.model.tokenize(word)], "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; the blank put before a text is taken off again."""
        raw = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" " if self.prefix else "")

    def verify(self, text: str) -> None:
        """Raise if the original library gives other ids."""
        if self.encode([text])[0].tolist() != original(self.path).encode(text, num_threads=1):
            raise ValueError(f"ids differ from SentencePiece's for a text that begins with {text[:80]!r}")


@functools.lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    return Codec(path)


@functools.lru_cache(maxsize=4)
def original(path: str):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, text and ids (little-endian unsigned 32-bit numbers) of every row of docs (doc_id, text).

    A null text is empty and has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            codec(model_file).verify(texts[0])
            ids = [i.tobytes() for i in codec(model_file).encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(ids, pa.binary())],
                                             names=["doc_id", "text", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        encode, "doc_id long, text string, ids binary")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, text as given, ids, and the text decoded from the ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [codec(model_file).decode(np.frombuffer(raw, "<u4")) for raw in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "text", "ids", "decoded"])

    return encoded.select("doc_id", "text", "ids").mapInArrow(decode, "doc_id long, text string, ids binary, decoded string")
