"""Token counts of documents, without tokenising any document.

A byte-level tokenizer first splits a text into pre-tokens and then each
pre-token into pieces, independently of the others. So every distinct pre-token
of the corpus is cut into pieces once, and a document's tokens are the sum over
its pre-tokens of how often they occur times how many pieces they have. No ids
are kept. Frequent pre-tokens, of which there is a fixed number at most, are
looked up where the text is read; only rare ones are joined.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.packing import SPLIT
from ledgerflow.llm.tables import written
from ledgerflow.llm.text import slices

# Distinct pre-tokens that a task collects before it passes them on.
HELD = 200_000
# Longest frequent pre-token, in characters, that is sent to every worker.
SHORT = 200


class PreTokens:
    """Splits texts as the tokenizer file at ``path`` does and counts the pieces of pre-tokens."""

    def __init__(self, path: str):
        import regex
        import tokenizers
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        if (before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_truncation()
        self.words = regex.compile(SPLIT)
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in added)) if added else None
        self.usual: set[str] = set()

    def split(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many special tokens stand in it by name."""
        parts = self.added.split(text) if self.added else [text]
        return [word for part in parts for word in self._words(part)], len(parts) - 1

    def _words(self, text: str) -> list[str]:
        new = set(text) - self.usual
        rare = {c for c in new if unicodedata.category(c) == "Cn"}
        self.usual |= new - rare
        if not rare:
            return self.words.findall(text)
        # Whether a recently assigned character is a letter depends on the Unicode version; the library decides.
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def pieces(self, words: list[str]) -> list[int]:
        return [len(e.ids) for e in self.library.encode_batch_fast(words, add_special_tokens=False)]


@functools.lru_cache(maxsize=4)
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(path)


def counted_words(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each distinct pre-token (word, documents, pieces) with the number of documents that hold it."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held = pre_tokens(tokenizer_file).split, Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              names=["word", "documents"])

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                held.update(set(split(text or "")[0]))
            if len(held) >= HELD:
                yield table()
                held.clear()
        yield table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            pieces = pre_tokens(tokenizer_file).pieces(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())],
                                             names=["word", "documents", "pieces"])

    words = docs.select("text").mapInArrow(distinct, "word string, documents long")
    return words.groupBy("word").agg(F.sum("documents").alias("documents")).mapInArrow(
        count, "word string, documents long, pieces long")


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, frequent: int = 500_000) -> DataFrame:
    """Tokens and UTF-8 bytes of every row's whole text: (doc_id, n_bytes, n_tokens).

    The counts are those of the tokenizers library without added tokens; the
    name of a special token inside a text is that one token. ``frequent``
    bounds how many pre-tokens are sent to every worker: those that make up at
    least that fraction of all (document, pre-token) pairs.

    A null or empty text has 0 tokens. Rows with repeated or null ids are
    counted one by one, an empty table gives no rows, and other columns are
    ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    words = written(spark, counted_words(docs, tokenizer_file), "token-words")
    pairs = words.agg(F.sum("documents")).first()[0] or 0
    often = words.where((F.col("documents") * frequent >= pairs) & (F.length("word") <= SHORT))
    known = spark.sparkContext.broadcast({r.word: r.pieces for r in often.select("word", "pieces").toLocalIterator()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces, row = pre_tokens(tokenizer_file).split, known.value, TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found, total = split(text or "")
                rare = {}
                for word, times in Counter(found).items():
                    if word in pieces:
                        total += times * pieces[word]
                    else:
                        rare[word] = times
                rows.append((row, doc_id, len((text or "").encode()), total, list(rare), list(rare.values())))
                row += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.list_(pa.string()), pa.list_(pa.int64())])],
                names=["row", "doc_id", "n_bytes", "common", "words", "times"])

    texts = written(spark, docs.mapInArrow(
        add_up, "row long, doc_id long, n_bytes long, common long, words array<string>, times array<long>"), "token-texts")
    rare = (texts.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("times"))))
            .join(words, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare")))
    return texts.join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_tokens"))
