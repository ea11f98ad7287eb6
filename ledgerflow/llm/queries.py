"""Corpus jobs over the stored tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, hard_negatives, importance, language_id, line_labels, main_text, metric_join, \
    packing, phrase_dedup, pieces, secret_grammar, token_counts, toxicity
from ledgerflow.llm.tables import share_package
from ledgerflow.sources.tables import read_table


def tokenizer(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, tables_dir, "documents")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one, and which row of each group stays."""
    return exact_dedup.exact_duplicates(spark, documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents never trains the model."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(spark, docs.where(~F.coalesce(held_out, F.lit(False))))
    return language_id.identify(spark, docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts by kind, a checksum of the fixed patterns' spans, and all spans."""
    found = secret_grammar.find_secrets(spark, documents(spark, tables_dir))

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def shown(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    order = F.array_sort(F.concat("base", "learned"), lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start))
                         .otherwise(rank(a.kind) - rank(b.kind)).cast("int"))
    return found.select("doc_id", *map(count, secret_grammar.KINDS),
                        F.sha2(shown(F.col("base")), 256).alias("base_sha256"), shown(order).alias("spans"))


def rank(kind):
    """Place of a span's kind among spans that start together."""
    return F.array_position(F.array(*map(F.lit, (*secret_grammar.KINDS, secret_grammar.LEARNED))), kind)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nearly all their three-word shingles, named by their smallest id."""
    return metric_join.similar_documents(spark, documents(spark, tables_dir), words=3, percent=90)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones word for word, and a checksum of what remains."""
    stripped = phrase_dedup.remove_repeats(spark, documents(spark, tables_dir))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    share_package(spark)
    texts = main_text.extract(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_documents(documents(spark, tables_dir), model)
    return pieces.decode_documents(encoded, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.col("text")).alias("round_trip"))


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a quality and a toxicity label."""
    labels = read_table(spark, tables_dir, "labels").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return documents(spark, tables_dir).select("doc_id", "text").join(labels, "doc_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and verdict of low quality and of toxicity for every document."""
    labelled = labelled_documents(spark, tables_dir).withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train(spark, labelled, ["low_quality", "toxic"])
    return toxicity.classify(spark, documents(spark, tables_dir), chain)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    model = line_labels.train(spark, labelled_documents(spark, tables_dir))
    return line_labels.judge(spark, documents(spark, tables_dir), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark texts, with the weight of every document."""
    return importance.resample(spark, documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a retrieval model is likely to confuse with the positives of every hundredth vector.

    The label of every seventh vector is moved on by one, which stands for wrong labels.
    """
    share_package(spark)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(spark, vectors, "id % 100 = 0")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.count_tokens(spark, documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
