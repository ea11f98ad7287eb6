"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
and read again as the next stage's documents. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, language_id, metric_join, packing, secret_grammar
from ledgerflow.llm.queries import documents, tokenizer
from ledgerflow.llm.tables import share_package, small_or_shuffled, written

# Share of the evidence that the best language needs; texts in none of the languages stay below.
LEAST_CONFIDENCE = 0.5


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """docs with a number of its own for each row, as a doc_id can be missing or on several rows."""
    return written(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "rows")


def _without(spark: SparkSession, keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of keyed less those whose number is in the one-column table rows."""
    gone = written(spark, rows.toDF("__gone"), "dropped")
    return keyed.join(small_or_shuffled(gone), F.col("__row") == F.col("__gone"), "left_anti").drop("__row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or in no known language; ``lang`` becomes the language found.

    Without any labelled text no language is known, and every document stays as it is.
    """
    share_package(spark)
    model = language_id.train(spark, docs)
    if not model.languages:
        return docs
    found = language_id.identify(spark, docs, model)
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CONFIDENCE))
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the largest id of each group of equal texts."""
    share_package(spark)
    keyed = _keyed(spark, docs)
    rows = exact_dedup.exact_duplicates(
        spark, keyed.select(F.struct("doc_id", "__row").alias("key"), "text"), id_column="key")
    return _without(spark, keyed, rows.where("NOT kept").select("doc_id.__row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; a missing id is the largest."""
    share_package(spark)
    keyed = _keyed(spark, docs)
    groups = written(spark, metric_join.similar_documents(spark, keyed.select(F.col("__row").alias("doc_id"), "text"))
                     .select(F.col("doc_id").alias("__row"), "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row"))
    stay = groups.join(keyed.select("doc_id", "__row"), "__row").groupBy("component_id").agg(first.alias("first")) \
        .select("first.__row")
    return _without(spark, keyed, groups.select("__row").join(stay, "__row", "left_anti"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    share_package(spark)
    keyed = _keyed(spark, docs).withColumnsRenamed({"doc_id": "__doc_id", "__row": "doc_id"})
    clean = secret_grammar.redact(spark, keyed, secret_grammar.find_secrets(spark, keyed)).drop("doc_id")
    return clean.withColumnRenamed("__doc_id", "doc_id").select(docs.columns).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    share_package(spark)
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
