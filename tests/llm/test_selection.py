"""Token counts, importance resampling, radix ranks and hard negatives against brute force over made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives, importance, token_counts
from ledgerflow.llm.radix_rank import radix_ranked
from ledgerflow.llm.tables import share_package

ODD = [None, "", " ", "a", "x" * 3000, " " * 5000 + "\n\n\tword", "ß" * 2000 + " é" * 500, "it's we'll 'tis",
       "before <|endoftext|> after<|endoftext|>", "字" * 300, "new letters ՘ՙ ₏1", "\x1c\x85    x", "A_B`c{d|1-2"]


@pytest.fixture(scope="module")
def texts(spark):
    share_package(spark)
    pick = random.Random(3)
    words = ["the", "The", "cat", "Zürich", "42", "x9", "re-run", "don't", "...", "\n", "über", "longerwordthanusual" * 4]
    made = [" ".join(pick.choices(words, k=pick.choice([5, 25, 80]))) for _ in range(80)]
    return ODD + made + made[:5]


def rows(spark, texts):
    ids = [*range(len(texts) - 2), None, 3]
    return spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)],
                                 "doc_id long, text string, n_tokens string").repartition(4)


@pytest.mark.parametrize("frequent", [1, 50, 100_000])
def test_token_counts_equal_the_tokenizer(spark, texts, frequent):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    got = token_counts.count_tokens(spark, rows(spark, texts), path, frequent=frequent).collect()
    ids = [*range(len(texts) - 2), None, 3]
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *w)) for i, w in zip(ids, want))
    assert token_counts.count_tokens(spark, rows(spark, texts).where("false"), path).count() == 0


def test_recent_letters_are_split_as_the_tokenizer_does():
    split = token_counts.PreTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for start in range(0, 0x30000, 0x400):
        text = "".join(f"a{chr(c)}1{chr(c)}!{chr(c)} " for c in range(start, start + 0x400) if not 0xD800 <= c < 0xE000)
        spans = [text[a:b] for _, (a, b) in split.library.pre_tokenizer.pre_tokenize_str(text)]
        assert split.split(text)[0] == spans


def word_features(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [zlib.crc32(f.encode()) % 1000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_resampling_equals_brute_force(spark, texts):
    target = ["the cat in Zürich", "42 cat the", None]
    corpus, wanted = (collections.Counter(b for t in part for b in word_features(t)[1]) for part in (texts, target))
    s_all, t_all = (sum(c.values()) + 1000 for c in (corpus, wanted))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(1000)}
    want = []
    for i, text in zip([*range(len(texts) - 2), None, 3], texts):
        words, buckets = word_features(text)
        weight = sum(gain[b] for b in buckets) // max(len(buckets), 1)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    part = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    for rank, w in enumerate(part[:30 * len(part) // 100], 1):
        w[4] = rank
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(spark, rows(spark, texts), benchmark, percent=30, buckets=1000).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(tuple(w[:5])) for w in want)
    assert importance.resample(spark, rows(spark, texts).where("false"), benchmark).count() == 0


def test_radix_ranks_follow_all_keys(spark):
    pick = random.Random(1)
    keys = [(pick.choice([0, 5, 70_000, 1 << 40]), pick.randrange(200)) for _ in range(700)] + [(5, 7)] * 300
    table = spark.createDataFrame(keys, "a long, b long").repartition(5)
    got = radix_ranked(spark, table, ["a", "b"], block=64).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1000)) and [(r.a, r.b) for r in got] == sorted(keys)


def test_hard_negatives_equal_brute_force(spark):
    share_package(spark)
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(12, 16))
    made = [(int(i), int(pick.integers(4)), (centres[i % 12] + pick.normal(size=16) * pick.choice([0, 0.1, 1])).tolist())
            for i in range(1500)]
    made += [(5000 + i, i % 4, centres[0].tolist()) for i in range(900)] + [made[20], made[40], made[40]]
    odd = [(9000, None, [1.0] * 16), (9001, 1, None), (None, 1, [1.0] * 16), (9020, 1, [float("nan")] * 16),
           (9040, 1, [None] * 16), (9060, 2, [float("inf")] * 16), (9080, 3, []), (9100, 2, [1.0])]
    table = spark.createDataFrame(made + odd, "id long, label int, vector array<double>").withColumn("score", F.lit("x"))
    good = [(i, label, np.floor(256 * np.array(v + [0.0] * (16 - len(v))))) for i, label, v in made + odd[-2:]]
    ids, labels, matrix = (np.array(c) for c in zip(*good))
    want = set()
    for anchor in sorted({i for i in ids.tolist() if i % 20 == 0}):
        at = ids.tolist().index(anchor)
        scores = matrix @ matrix[at]
        order = np.lexsort((ids, -scores))
        positives = [k for k in order if labels[k] == labels[at] and ids[k] != anchor][:5]
        for place, p in enumerate(positives):
            fits = [k for k in order if labels[k] != labels[at] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            want |= {(anchor, place, int(ids[p]), r, int(ids[k]), int(scores[p]), int(scores[k])) for r, k in enumerate(fits[:5], 1)}
    got = hard_negatives.mine(spark, table, "id % 20 = 0", part_rows=600).collect()
    assert len(want) > 1000 and sorted(map(tuple, got)) == sorted((w[0], *w[2:]) for w in want)
    assert hard_negatives.mine(spark, table.where("false"), "true").count() == 0
