"""The classifier chain on held-out texts, odd rows and empty tables."""

from __future__ import annotations

import random

import numpy as np

from ledgerflow.llm import toxicity
from ledgerflow.llm.tables import share_package


def test_held_out_texts_are_told_apart(spark):
    """Made-up texts: 'grim' words mark the first label; the second needs the first and one more word."""
    share_package(spark)
    pick = random.Random(7)
    plain = [f"word{i}" for i in range(300)]

    def row(i):
        rude = pick.random() < 0.4
        threat = rude and pick.random() < 0.5
        words = pick.choices(plain, k=40) + ["grimly"] * rude + ["beware"] * threat
        pick.shuffle(words)
        return i, " ".join(words), int(rude), int(threat), "x"

    table = spark.createDataFrame([row(i) for i in range(900)], "doc_id long, text string, rude int, threat int, p_rude string")
    chain = toxicity.train(spark, table.where("doc_id < 600"), ["rude", "threat"])
    assert [len(w) for w in chain.weights][1] == len(chain.weights[0]) + 1
    held_out = table.where("doc_id >= 600")
    found = toxicity.classify(spark, held_out, chain).withColumnsRenamed({"rude": "says_rude", "threat": "says_threat"}).join(
        held_out.drop("p_rude"), "doc_id").collect()
    assert len(found) == 300
    assert np.mean([r.says_rude == bool(r.rude) for r in found]) > 0.95
    assert np.mean([r.says_threat == bool(r.threat) for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "grimly " * 50_000)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.rude) for r in toxicity.classify(spark, odd, chain).collect())[1:] == [(1, False), (1, False)]


def test_without_labelled_rows_every_text_is_clean(spark):
    share_package(spark)
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    chain = toxicity.train(spark, none, ["toxic"])
    assert toxicity.classify(spark, none, chain).count() == 0
    texts = spark.createDataFrame([(1, "anything")], "doc_id long, text string")
    assert [r.toxic for r in toxicity.classify(spark, texts, chain).collect()] == [False]
