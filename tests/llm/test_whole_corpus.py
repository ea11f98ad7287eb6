"""Documents that must not get lost: texts without language labels and very long runs of blanks (all made up)."""

from __future__ import annotations

import os

import corpus_pipeline
from ledgerflow.llm import packing


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(i, t, None, "web", 3) for i, t in enumerate(["some text", "noch ein Text", "", None])],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    assert sorted(map(str, corpus_pipeline.keep_known_languages(spark, docs, "").collect())) == sorted(map(str, docs.collect()))


def test_a_million_blanks_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for text in (" " * 1_100_000 + "end", "\n" * 1_100_000 + "end", "plain text"):
        assert packing.token_ids(path, text).tolist() == packing.library_encoder(path).encode(text, add_special_tokens=False).ids
