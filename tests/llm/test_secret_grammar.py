"""Credentials that no fixed pattern finds, texts full of credentials, and the patterns against brute force."""

from __future__ import annotations

import random
import re
import time

from ledgerflow.llm import secret_grammar
from ledgerflow.llm.tables import share_package

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def brute_base(text):
    """Spans by the three patterns with their least lengths, one kind after the other."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda f: (f[1], secret_grammar.KINDS.index(f[0])))


def test_patterns_equal_brute_force():
    pick = random.Random(4)
    parts = ["password", "TOKEN", "api_key", "apikey", "ſecret", "secret", "=", ": ", '"', "'", " ", "abc123", "0123456789abcdef" * 2,
             "AKIA", "ABCDEFGH12345678", "é", "\n", "x", "deadbeef"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert [f[:3] for f in secret_grammar.find_base(text)] == brute_base(text), repr(text)


def test_credentials_without_a_keyword_are_learned(spark):
    """Made-up credentials in two formats, one of them short and one of letters only, among ordinary words."""
    share_package(spark)
    pick = random.Random(8)
    words = ["".join(pick.choices(LETTERS, k=pick.randint(2, 12))) for _ in range(3000)]

    def prose():
        return " ".join(pick.choices(words, k=40))

    def short():
        return "k_" + "".join(pick.choices("0123456789", k=9))

    def lettered():
        return "".join(pick.choices(LETTERS.upper(), k=12)) + "="

    texts = [f"{prose()} token: {kind()} {prose()}" for _ in range(150) for kind in (short, lettered)]
    bare = [short(), lettered(), short()]
    odd = [f"é {bare[0]} {prose()} {bare[1]}", f"({bare[2]})", prose(), None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + odd)], "doc_id long, text string, base string")
    found = {r.doc_id: r for r in secret_grammar.find_secrets(spark, table).collect()}
    at = len(texts)
    assert [[odd[i][s.start:s.end] for s in found[at + i].learned] for i in range(3)] == [bare[:2], bare[2:], []]
    assert found[at + 3].learned == found[at + 4].base == [] and not any(found[i].learned for i in range(at))
    clean = {r.doc_id: r.text for r in secret_grammar.redact(spark, table.where(f"doc_id >= {at}"), secret_grammar.find_secrets(spark, table)).collect()}
    assert clean[at + 1] == "([secret])" and clean[at + 2] == odd[2]


def test_time_grows_with_the_text_and_not_with_its_square():
    """A made-up text of 40,000 assigned values, each followed by another token."""
    text = " ".join(f"password=a{n:06d}b other{n:06d}" for n in range(40_000))
    model = secret_grammar.FormatModel({"assign": [f"a{n:06d}b" for n in range(300)]}, ["ordinary", "tokens"] * 50)
    began = time.process_time()
    taken = secret_grammar.find_base(text)
    model.find(text, taken)
    left = list(secret_grammar.outside(secret_grammar.TOKEN.finditer(text), taken))
    assert len(taken) == len(left) == 40_000 and time.process_time() - began < 10
