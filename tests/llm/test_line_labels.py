"""Counts and decoding against plain statements of them, and texts that hold both kinds of lines."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from ledgerflow.llm import line_labels
from ledgerflow.llm.tables import share_package


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})}


def test_counts_equal_brute_force():
    pick = random.Random(3)
    texts = ["".join(pick.choices(["a", "b ", "é", " ", "\n", "\t", "#", "|x", "\r\n", "a b c "], k=pick.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " \n ", "a", "a\na\n\na", "\x0b\x0c"]
    found = line_labels.measure(pa.array(texts, pa.string())).counts
    for i, text in enumerate(texts):
        assert {name: int(values[i]) for name, values in found.items()} == counts(text), repr(text)


def test_decoding_finds_the_best_labels_of_all():
    pick = np.random.default_rng(2)
    for length in [[1], [2, 5, 0, 3], [7, 7], [0]]:
        model = line_labels.LineModel(pick.normal(size=4), pick.normal(size=(2, 2)))
        first = line_labels.running(length)
        rows = pick.normal(size=(first[-1], 4))
        labels = model.decode(rows, first)
        for a, b in zip(first[:-1], first[1:]):
            def score(way):
                return sum(rows[a + i] @ model.weights * y for i, y in enumerate(way)) + sum(model.moves[p] for p in zip(way, way[1:]))
            best = max(itertools.product((0, 1), repeat=b - a), key=score)
            assert list(labels[a:b]) == list(best)


def test_a_text_with_a_menu_and_a_story_gets_both_labels(spark):
    """Made-up pages: menus and imprints that many share around stories of their own, and texts of nothing but symbols."""
    share_package(spark)
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 9))) for _ in range(500)]
    menus = ["Home | News | Contact", "Start | Shop | Help | Log in", "Home | About us"]

    def story(lines):
        return [" ".join(pick.choices(words, k=pick.randint(25, 50))) + "." for _ in range(lines)]

    good = ["\n".join([pick.choice(menus), *story(pick.randint(2, 5)), "All rights reserved"]) for _ in range(150)]
    bad = ["\n".join(" | ".join(pick.choices(words, k=9)) for _ in range(6)) for _ in range(50)]
    table = spark.createDataFrame([(i, t, int(i < 150)) for i, t in enumerate(good + bad)], "doc_id long, text string, quality int")
    model = line_labels.train(spark, table)
    page = "\n".join(["Top | Blog | Search", *story(3), "Printed by us"])
    found = line_labels.measure(pa.array([page]))
    assert list(model.decode(found.lines, found.first_line)) == [0, 1, 1, 1, 0]
    verdict = {r.doc_id: r for r in line_labels.judge(spark, table, model).collect()}
    assert all(verdict[i].kept and verdict[i].content_share < 1 for i in range(150)) and not any(verdict[i].kept for i in range(150, 200))


def test_lines_of_copied_texts_stay_content():
    """Ten copies of one text share their lines and neighbours; line 1 stands in five different texts."""
    copies = [2, 3, 4, 5] * 10
    others = [v for n in range(5) for v in (10 + n, 1, 20 + n)]
    first = line_labels.running([4] * 10 + [3] * 5)
    shared = line_labels.shared_lines(np.array(copies + others, np.uint64), first)
    assert list(np.flatnonzero(shared)) == [41, 44, 47, 50, 53]
