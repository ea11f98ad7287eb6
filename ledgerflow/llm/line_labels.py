"""Quality rules on text, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field looks at each line's make-up and place
(length, case, symbols, repetition, first or last line) and at the label of the
line before it. It learns from labelled documents: lines that many of them share
are boilerplate, and so is all of a bad text. Viterbi decoding gives the likeliest
labels of all lines together; a document is kept if enough of its words stand in
content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language_id import bounded_sample
from ledgerflow.llm.text import SPACE, SYMBOL_VALUES, U64, Spans, mix, slices, split_words, window_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
FEATURES = 17


def per(sums: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return sums[edges[1:]] - sums[edges[:-1]]


def running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags)))


@dataclass
class Measured:
    """Counts per document, and the features, word counts and hashes of all lines with a word."""

    counts: dict[str, np.ndarray]
    lines: np.ndarray
    line_hashes: np.ndarray
    line_words: np.ndarray
    first_line: np.ndarray


def measure(column: pa.Array) -> Measured:
    """Counts and line features of each text of a string column."""
    words = split_words(column)
    data, edges = words.data, words.offsets
    n_docs, n_words = len(edges) - 1, np.diff(words.first)
    doc = np.repeat(np.arange(n_docs), n_words)
    letters = running(~SPACE[data] & ((data & 0xC0) != 0x80))
    symbols = running(SYMBOLS[data])

    # Words in three-word windows that occur twice or more in the same text.
    repeated = np.zeros(len(doc), bool)
    if len(doc) >= 3:
        same = np.flatnonzero(doc[:-2] == doc[2:])
        keys = mix(window_hashes(words.hashes, 3)[same] + doc[same].astype(U64) * U64(0x9E3779B97F4A7C15))
        _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
        for step in range(3):
            repeated[same[times[back] > 1] + step] = True

    # Lines end at newlines and at the end of each text; those without a word are left out.
    newline = np.flatnonzero(data == 10)
    starts = np.union1d(edges[:-1], newline + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - np.isin(ends - 1, newline)
    word_at = np.searchsorted(words.starts, starts)
    in_line = np.searchsorted(words.starts, ends) - word_at
    starts, ends, word_at, in_line = (a[in_line > 0] for a in (starts, ends, word_at, in_line))
    owner = np.searchsorted(edges, starts, side="right") - 1
    hashes = Spans(SYMBOL_VALUES[data]).hashes(starts, ends)
    keys = mix(hashes + owner.astype(U64) * U64(0x9E3779B97F4A7C15))
    _, first, back, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False

    length = np.maximum(letters[ends] - letters[starts], 1)
    upper = running((data >= 65) & (data <= 90))
    digits = running((data >= 48) & (data <= 57))
    marks = running(np.isin(data, list(b"!|:=_/")))
    echo = running(repeated)
    last = data[np.maximum(ends - 1, 0)] if len(ends) else data[:0]

    def share(sums):
        return (sums[ends] - sums[starts]) / length

    by_doc = np.searchsorted(owner, np.arange(n_docs + 1))
    begins, stops = np.isin(np.arange(len(owner)), by_doc[:-1]), np.isin(np.arange(len(owner)) + 1, by_doc[1:])
    longest = np.maximum.reduceat(in_line, np.flatnonzero(begins))[np.cumsum(begins) - 1] if len(owner) else in_line
    echoed = (echo[word_at + in_line] - echo[word_at]) / np.maximum(in_line, 1)
    rows = np.column_stack([
        np.ones(len(starts)), np.log1p(in_line) / 5, in_line < 4, in_line > 25, length / np.maximum(in_line, 1) / 10,
        share(upper), share(upper) > 0.4, share(digits), np.minimum(share(symbols) * 5, 2), np.minimum(share(marks) * 5, 2),
        times[back] > 1, again, echoed, last == 46, begins & ~stops, stops & ~begins,
        in_line / np.maximum(longest, 1)]).astype(np.float32)
    counts = {"n_words": n_words, "word_chars": per(letters, edges), "n_symbols": per(symbols, edges),
              "n_dup_lines": per(running(again), by_doc), "n_repeat_words": per(echo, words.first)}
    return Measured(counts, rows, hashes, in_line, by_doc)


def steps(first: np.ndarray) -> Iterator[np.ndarray]:
    """Line numbers at the first, second, ... place of every document, longest documents first."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    starts, length = first[:-1][order], length[order]
    for place in range(int(length[0]) if len(length) else 0):
        yield starts[:int(np.searchsorted(-length, -place, side="left"))] + place


@dataclass
class LineModel:
    """Weights of content over boilerplate per feature, and of each pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels (1: content) of the lines of each document, by Viterbi decoding."""
        score = np.column_stack([np.zeros(len(rows)), rows @ self.weights])
        back = np.zeros((len(rows), 2), np.int8)
        places = list(steps(first))
        for before, now in zip(places[:-1], places[1:]):
            ways = score[before[:len(now)]][:, :, None] + self.moves
            back[now] = ways.argmax(axis=1)
            score[now] += ways.max(axis=1)
        labels = score.argmax(axis=1).astype(np.int8)
        for before, now in zip(places[-2::-1], places[:0:-1]):
            labels[before[:len(now)]] = back[now, labels[now]]
        return labels


def fit(rows: np.ndarray, first: np.ndarray, truth: np.ndarray, rounds: int = 250, penalty: float = 1e-4) -> LineModel:
    """Maximum likelihood by gradient steps over forward and backward sums."""
    places = list(steps(first))
    parameters, mean, spread = (np.zeros(rows.shape[1] + 4) for _ in range(3))
    seen = np.zeros((2, 2))
    for before, now in zip(places[:-1], places[1:]):
        np.add.at(seen, (truth[before[:len(now)]], truth[now]), 1)
    for turn in range(1, rounds + 1):
        weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
        local = np.exp(np.clip(np.column_stack([np.zeros(len(rows)), rows @ weights]), -20, 20))
        ahead, behind, factor = local.copy(), np.ones((len(rows), 2)), np.exp(moves)
        for place, now in enumerate(places):
            if place:
                ahead[now] *= ahead[places[place - 1][:len(now)]] @ factor
            ahead[now] /= ahead[now].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for place in range(len(places) - 1, 0, -1):
            now, before = places[place], places[place - 1][:len(places[place])]
            onward = local[now] * behind[now]
            both = ahead[before][:, :, None] * factor * onward[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[before] = onward @ factor.T
            behind[before] /= behind[before].sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance = chance[:, 1] / chance.sum(axis=1)
        gradient = np.append(rows.T @ (chance - truth), (expected - seen).ravel()) / max(len(rows), 1) + penalty * parameters
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        parameters = parameters - 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-9)
    return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def shared_lines(hashes: np.ndarray, first: np.ndarray, least: int = 3) -> np.ndarray:
    """Which lines are boilerplate: they stand in ``least`` or more documents, mostly between other neighbours.

    The lines of copied documents come with the same neighbours each time and stay content.
    """
    at = np.arange(len(hashes))
    owner = np.searchsorted(first, at, side="right") - 1
    edge = U64(0)
    before = np.where(np.isin(at, first), edge, np.roll(hashes, 1))
    after = np.where(np.isin(at + 1, first), edge, np.roll(hashes, -1))
    around = mix(mix(before + hashes) + after * U64(3))

    def different(other: np.ndarray) -> np.ndarray:
        """For every line, how many different values of ``other`` its text comes with."""
        pairs = np.unique(np.column_stack([hashes, other.astype(U64)]), axis=0)
        texts, times = np.unique(pairs[:, 0], return_counts=True)
        return times[np.searchsorted(texts, hashes)]

    documents = different(owner)
    return (documents >= least) & (2 * different(around) > documents)


def train(spark: SparkSession, docs: DataFrame, sample: int = 3000, longest: int = 300) -> LineModel:
    """Fit on docs (doc_id, text, quality 0 or 1).

    Content are the lines of good texts, apart from those that several texts
    share. ``sample`` bounds the labelled documents used; those of more than
    ``longest`` lines teach nothing, so that the fit takes bounded time. Without
    labelled documents every line counts as content.
    """
    usable = bounded_sample(docs.where("quality IS NOT NULL AND text IS NOT NULL"), F.col("doc_id"), sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = measure(batch.column("text"))
            ends = [(a, b if b - a <= longest else a) for a, b in zip(found.first_line[:-1], found.first_line[1:])]
            parts = [pa.array([of[a:b].tobytes() for a, b in ends], pa.binary()) for of in (found.lines, found.line_hashes)]
            yield pa.RecordBatch.from_arrays([*parts, batch.column("quality")], names=["rows", "hashes", "quality"])

    table = usable.selectExpr("cast(text as string) text", "cast(quality as int) quality").mapInArrow(
        read, "rows binary, hashes binary, quality int").where("length(rows) > 0").toArrow()
    if not table.num_rows:
        return LineModel(np.eye(1, FEATURES)[0], np.zeros((2, 2)))
    rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.float32).reshape(-1, FEATURES)
    parts = [np.frombuffer(raw, U64) for raw in table["hashes"].to_pylist()]
    length = [len(p) for p in parts]
    first = running(length)
    good = np.repeat(table["quality"].to_numpy(), length)
    return fit(rows, first, good * ~shared_lines(np.concatenate(parts), first))


def judge(spark: SparkSession, docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """Counts and verdict of every row of docs (doc_id, text); a null text has no words.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows. content_share is the share of words in content lines;
    kept needs ``least_content`` of it and no failed rule.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = measure(batch.column("text"))
            content = running(found.line_words * model.decode(found.lines, found.first_line))
            share = per(content, found.first_line) / np.maximum(found.counts["n_words"], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found.counts[n].astype(np.int64)) for n in names),
                                              pa.array(share.astype(float))], names=["doc_id", *names, "content_share"])

    counted = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        count, "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", content_share double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_share") >= least_content))
