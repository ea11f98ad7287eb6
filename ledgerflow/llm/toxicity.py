"""Toxic documents by a chain of linear classifiers.

The labels are predicted one after the other. Each model sees the document's
words and word beginnings, and the probabilities of all earlier labels. While
training, those probabilities come from models fitted without the row's own
fold, so later models learn from inputs as uncertain as those they will get.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language_id import LetterRuns, bounded_sample
from ledgerflow.llm.linear import apply_logistic, fit_logistic
from ledgerflow.llm.tables import written
from ledgerflow.llm.text import U64, mix, signed, slices

BEGINNINGS = (3, 4, 5)
FOLDS = 4


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, and the text each belongs to."""
    runs = LetterRuns(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(runs.first))
    parts = [mix(runs.words())]
    for size in BEGINNINGS:
        parts.append(mix(runs.spans.hashes(runs.starts, np.minimum(runs.starts + size, runs.ends)) + U64(size)))
    return np.concatenate(parts), np.tile(owner, len(parts))


@dataclass
class Chain:
    """Chosen feature hashes, one weight vector per label in order, and each label's decision threshold."""

    labels: list[str]
    known: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def rows(self, texts: list[str | None]) -> np.ndarray:
        """Damped counts of the chosen features."""
        hashes, owner = features(texts)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        hit = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        counts = np.bincount(owner[hit] * len(self.known) + at[hit], minlength=len(texts) * len(self.known))
        return np.log1p(counts.reshape(len(texts), len(self.known))).astype(np.float32)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each label (column) for each text."""
        rows = self.rows(texts)
        for weights in self.weights:
            rows = np.column_stack([rows, apply_logistic(weights, rows)])
        return rows[:, len(self.known):]


def best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The score from which precision and recall are best balanced."""
    order = np.argsort(-scores)
    hits = np.cumsum(truth[order])
    balance = 2 * hits / (np.arange(1, len(order) + 1) + max(truth.sum(), 1))
    at = int(np.argmax(balance)) if len(order) else 0
    below = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((scores[order[at]] + below) / 2) if len(order) and truth.any() else 1.1


def train(spark: SparkSession, docs: DataFrame, labels: list[str], sample: int = 4000, chosen: int = 800) -> Chain:
    """Fit the chain on docs (doc_id, text and a 0/1 column per label), in the order of ``labels``.

    ``sample`` bounds the labelled rows used and ``chosen`` the features kept,
    those most unevenly spread over a label. Rows with a missing label teach
    nothing; without rows every text scores as clean.
    """
    usable = docs.dropna(subset=labels).select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                                               *[F.col(c).cast("int") for c in labels])
    usable = written(spark, bounded_sample(usable, F.col("doc_id"), sample), "labelled")

    def occur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, owner = features(batch.column("text").to_pylist())
            found = np.unique(np.stack([hashes, owner.astype(U64)]), axis=1)
            row = found[1].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(found[0].copy())), *(batch.column(c).take(pa.array(row)) for c in labels)],
                names=["feature", *labels])

    counted = usable.mapInArrow(occur, "feature long, " + ", ".join(f"{c} int" for c in labels)) \
        .groupBy("feature").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in labels]).where("n >= 4")
    counted = written(spark, counted, "features")
    totals = usable.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in labels]).first()
    known: set[int] = set()
    for label in labels:
        share = (totals[label] or 0) / max(totals["n"], 1)
        spread = F.abs(F.col(label) - F.col("n") * share) / F.sqrt(F.col("n"))
        top = counted.orderBy(F.desc(spread), "feature").limit(chosen // len(labels))
        known |= {r.feature for r in top.select("feature").collect()}
    chain = Chain(labels, np.sort(np.array(sorted(known), np.int64).view(U64)), [], [])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw = [r.tobytes() for r in chain.rows(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(raw, pa.binary()), *(batch.column(c) for c in labels)],
                                             names=["row", *labels])

    table = usable.mapInArrow(measure, "row binary, " + ", ".join(f"{c} int" for c in labels)).toArrow()
    rows = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(table.num_rows, len(chain.known))
    fold = np.arange(len(rows)) % FOLDS
    for label in labels:
        truth = table[label].to_numpy().astype(float)
        unseen = np.zeros(len(rows), np.float32)
        for part in range(FOLDS if len(rows) >= FOLDS else 0):
            weights = fit_logistic(rows[fold != part], truth[fold != part])
            unseen[fold == part] = apply_logistic(weights, rows[fold == part])
        chain.weights.append(fit_logistic(rows, truth))
        chain.thresholds.append(best_threshold(unseen, truth))
        rows = np.column_stack([rows, unseen])
    return chain


def classify(spark: SparkSession, docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, then for each label its probability (p_<label>) and decision; a null text has no words."""
    shared = spark.sparkContext.broadcast(chain)
    columns = [f"{kind}{label}" for label in chain.labels for kind in ("p_", "")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = shared.value.predict(batch.column("text").to_pylist())
            arrays = [a for i, least in enumerate(shared.value.thresholds)
                      for a in (pa.array(found[:, i].astype(float)), pa.array(found[:, i] >= least))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *columns])

    schema = ", ".join(["doc_id long", *(f"{c} {'double' if i % 2 == 0 else 'boolean'}" for i, c in enumerate(columns))])
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(score, schema)
