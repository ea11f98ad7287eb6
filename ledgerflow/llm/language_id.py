"""Language identification by words first, then by ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. An
unseen word backs off: to its known 5-grams, else its known 4-grams, and so on
down to single letters. Word boundaries count as a character of the n-grams.
A document's language is the one with the highest total; the score is its
posterior share at the strength of the square root of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerflow.llm.tables import written
from ledgerflow.llm.text import U64, Spans, mix, signed, slices

UNKNOWN = "und"
LONGEST = 5
# Documents that a language teaches with, if it has them, however many languages there are.
LEAST_DOCUMENTS = 50
_letters = np.zeros(0, bool)


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


class LetterRuns:
    """Lower-cased letter runs of several texts, as spans of one code point sequence."""

    def __init__(self, texts: list[str | None]):
        lowered = [(t or "").lower() for t in texts]
        points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters()[points]
        self.starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        self.ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        self.spans = Spans(mix(np.where(letter, points, 0).astype(U64) + U64(1)))
        edges = np.cumsum([1] + [len(t) + 1 for t in lowered])
        self.first = np.searchsorted(self.starts, edges)

    def words(self) -> np.ndarray:
        return self.spans.hashes(self.starts, self.ends)

    def grams(self, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of the chosen words, boundaries included, and the position in ``which`` of each."""
        left, right = self.starts[which] - (size > 1), self.ends[which] + (size > 1)
        count = np.maximum(right - left - size + 1, 0)
        owner = np.repeat(np.arange(len(which)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + left[owner]
        return self.spans.hashes(at, at + size), owner


@dataclass
class LanguageModel:
    """Per size (0: whole words) the sorted hashes and their centred log frequencies by language."""

    languages: list[str]
    hashes: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]

    def look_up(self, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the score rows of those."""
        known = self.hashes.get(size, np.zeros(0, U64))
        if not len(known):
            return np.zeros(len(wanted), bool), np.zeros((0, len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        found = known[at] == wanted
        return found, self.scores[size][at[found]]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the unknown label with score 0 where there is no letter."""
        runs = LetterRuns(texts)
        count = np.diff(runs.first)
        total = np.zeros((len(runs.starts), len(self.languages)))
        found, rows = self.look_up(0, runs.words())
        total[found] = rows
        open_words = np.flatnonzero(~found)
        for size in range(LONGEST, 0, -1):
            if not len(open_words):
                break
            grams, owner = runs.grams(open_words, size)
            found, rows = self.look_up(size, grams)
            hits = np.bincount(owner[found], minlength=len(open_words))
            for i in range(len(self.languages)):
                sums = np.bincount(owner[found], rows[:, i], len(open_words))
                total[open_words, i] = sums / np.maximum(hits, 1)
            open_words = open_words[hits == 0]
        sums = np.zeros((len(total) + 1, len(self.languages)))
        np.cumsum(total, axis=0, out=sums[1:])
        evidence = (sums[runs.first[1:]] - sums[runs.first[:-1]]) / np.sqrt(np.maximum(count, 1))[:, None]
        share = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, count)]
        return names, np.where(count > 0, share[np.arange(len(best)), best], 0.0)


def bounded_sample(docs: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` documents, those with the smallest hashes of ``key``; only one number reaches the driver."""
    place = F.xxhash64(key.cast("string"))
    last = docs.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    return docs.where(place <= F.lit(last)) if last is not None else docs.limit(0)


def shares(counts: dict[str, int], sample: int) -> dict[str, int]:
    """Documents to draw per language: even shares, where what a small language lacks goes to the larger ones."""
    drawn, left = {}, sample
    for place, (lang, count) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0]))):
        drawn[lang] = min(count, max(left // (len(counts) - place), LEAST_DOCUMENTS))
        left -= drawn[lang]
    return drawn


def sample_by_language(docs: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` labelled documents, of every language; only a count per language reaches the driver."""
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return docs.limit(0)
    drawn = shares(counts, sample)
    # Hashes are spread evenly, so a part of their range holds that part of a language's documents.
    parts = docs.sparkSession.createDataFrame(
        [(lang, n / counts[lang]) for lang, n in drawn.items()], "lang string, part double")
    place = F.xxhash64("doc_id", "text") / F.lit(2.0**64) + 0.5
    return docs.join(F.broadcast(parts), "lang").where((F.col("part") >= 1) | (place < F.col("part"))).drop("part")


def train(spark: SparkSession, docs: DataFrame, sample: int = 6000, vocabulary: int = 100_000) -> LanguageModel:
    """Learn from a bounded sample of labelled documents (doc_id, text, lang).

    ``sample`` bounds the documents, and each language has its share of them,
    however rare it is. ``vocabulary`` bounds the entries kept for words and for
    each n-gram length; those with the largest shares of their languages come
    first. Rows without a label or a text teach nothing. Without any labelled
    row the model has no languages.
    """
    labelled = sample_by_language(docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")), sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs = LetterRuns(batch.column("text").to_pylist())
            names, language = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            of_word = np.repeat(language, np.diff(runs.first))
            for size in range(LONGEST + 1):
                grams, owner = runs.grams(np.arange(len(of_word)), size) if size else (runs.words(), slice(None))
                for i, name in enumerate(names):
                    found, times = np.unique(grams[of_word[owner] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(np.full(len(found), size)),
                         pa.array(signed(found)), pa.array(times)], names=["lang", "size", "gram", "times"])

    counts = written(spark, labelled.select("text", "lang").mapInArrow(
        count, "lang string, size long, gram long, times long").groupBy("lang", "size", "gram")
        .agg(F.sum("times").alias("times")).groupBy("size", "gram")
        .agg(F.collect_list(F.struct("lang", "times")).alias("by")), "language-counts")
    totals = {r.lang: r.n for r in counts.where("size = 0").select(F.explode("by").alias("by")).groupBy("by.lang")
              .agg(F.sum("by.times").alias("n")).collect()}
    languages = sorted(totals)
    model = LanguageModel(languages, {}, {})
    if not languages:
        return model
    words = F.create_map(*(F.lit(x) for lang in languages for x in (lang, float(totals[lang]))))
    weight = F.aggregate("by", F.lit(0.0), lambda total, b: total + b.times / words[b.lang])
    for size in range(LONGEST + 1):
        top = counts.where(F.col("size") == size).orderBy(F.desc(weight), "gram").limit(vocabulary).toArrow()
        if not top.num_rows:
            continue
        grams = top["gram"].to_numpy().view(U64)
        by = top["by"].combine_chunks()
        table = np.zeros((len(grams), len(languages)))
        row = np.repeat(np.arange(len(grams)), np.diff(by.offsets.to_numpy()))
        column = np.searchsorted(languages, by.flatten().field("lang").to_numpy(zero_copy_only=False).astype(str))
        table[row, column] = by.flatten().field("times").to_numpy()
        # What a language lacks counts the same for all, so that one with few texts does not win by it.
        share = table / np.maximum(table.sum(axis=0), 1)
        rates = np.log(share + 0.5 / table.sum(axis=0).max())
        order = np.argsort(grams)
        model.hashes[size] = grams[order]
        model.scores[size] = (rates - rates.mean(axis=1, keepdims=True))[order].astype(np.float32)
    return model


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred and score (0 to 1) added; columns of these names are replaced.

    A null text, a text without letters and any text under a model without
    languages give the unknown label and score 0. Only the text is looked at.
    """
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            if shared.value.languages:
                names, scores = shared.value.predict(texts)
            else:
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(label, schema)
