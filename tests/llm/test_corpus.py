"""Corpus operators against brute force; all texts and credentials are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from ledgerflow.llm import (
    components, exact_dedup, language_id, line_labels, metric_join, packing, phrase_dedup, pieces, secret_grammar)
from ledgerflow.llm.main_text import main_text
from ledgerflow.llm.tables import share_package

SCHEMA = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, shared passages and odd rows; ``kept`` clashes with a result column."""
    share_package(spark)
    pick = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 20, 60, 200]))) for _ in range(60)]
    for text in texts[:15]:
        changed = text.split()
        changed[len(changed) // 2] = "other"
        texts += [text.upper().replace("É", "é"), " ".join(changed), texts[20] + " " + text]
    texts += ["", None, " \n\t", " ", "ß" * 70000, texts[0], texts[0], "a " * 3000]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]


def frame(spark, docs):
    return spark.createDataFrame(docs, SCHEMA).repartition(5)


def folded(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_duplicates(spark, docs):
    groups = collections.defaultdict(list)
    for i, text, _ in docs:
        groups[folded(text)].append(i)
    rows = exact_dedup.exact_duplicates(spark, frame(spark, docs)).collect()
    assert len(rows) == len(docs)
    text_of = {i: folded(t) for i, t, _ in docs}
    for r in rows:
        same = groups[text_of[r.doc_id]]
        assert (r.keep_id, r.group_size) == (max(same), len(same))
        assert r.text_sha256 == hashlib.sha256(text_of[r.doc_id].encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(groups)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, docs, words, percent):
    sets = {}
    for i, text, _ in docs:
        w = folded(text).encode().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    rows = metric_join.similar_documents(spark, frame(spark, docs), words, percent).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in sets}


def test_families_join_exactly_by_pivots():
    pick = np.random.default_rng(3)
    base = np.arange(300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([pick.choice(base, 300 - k, replace=False), pick.integers(1000, 9000, k).astype(np.uint64)]))
            for k in pick.integers(0, 60, 200)]
    root = list(range(200))
    for a in range(200):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    found = metric_join.Family(sets, 90).join()
    assert len(set(zip(root, found))) == len(set(root)) == len(set(found))


def test_versions_of_one_text_are_linked_without_reading_all_their_shingles_for_each(monkeypatch):
    pick, passes, shared = np.random.default_rng(4), [], metric_join.Family._shared
    text = pick.integers(0, 1 << 40, 300).astype(np.uint64)
    sets = []
    for edits in pick.integers(0, 80, 400):
        version = text.copy()
        version[pick.integers(0, 300, edits)] = pick.integers(0, 1 << 40, edits)
        sets.append(np.unique(version))
    monkeypatch.setattr(metric_join.Family, "_shared", lambda *args: passes.append(1) or shared(*args))
    root, contents = metric_join.Family(sets, 80).join(), [set(s.tolist()) for s in sets]
    expected = list(range(len(sets)))
    for i, a in enumerate(contents):
        for j, b in enumerate(contents[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert root.tolist() == expected and 50 < len(set(expected)) < 350
    assert len(passes) <= 2 * metric_join.PIVOTS


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_always_meet_under_a_key(percent):
    pick = np.random.default_rng(percent)
    routing, links = metric_join.Routing(percent), 0
    for size in np.exp(pick.uniform(0, 6, 3000)).astype(int):
        changed = pick.integers(0, size * (100 - percent) // percent + 2)
        removed = min(pick.integers(0, changed + 1), size - 1)
        pool = pick.integers(0, 1 << 64, size + changed, dtype=np.uint64)
        sets = [np.unique(pool[:size]), np.unique(pool[removed:size + changed - removed])]
        shared = len(np.intersect1d(*sets))
        if percent * (len(sets[0]) + len(sets[1]) - shared) <= 100 * shared < 100 * max(map(len, sets)):
            keys, owner, sent, lack = routing.keys(sets)
            assert np.bincount(owner, minlength=2).tolist() == sent.sum(axis=1).tolist()
            first = [{k for kind in range(3) for k in np.sort(keys[(owner == i) & (keys % 4 == kind)])[:lack[i, kind] + 1]}
                     for i in (0, 1)]
            assert first[0] & first[1]
            links += 1
    assert links > 500


def test_unrelated_documents_are_not_compared_when_all_their_shingles_are_common(spark, monkeypatch):
    share_package(spark)
    pick, tables, write = random.Random(8), {}, metric_join.written
    monkeypatch.setattr(metric_join, "written", lambda s, rows, label: tables.setdefault(label, write(s, rows, label)))
    texts = [" ".join(pick.choices("abcdefgh", k=150)) for _ in range(300)]
    rows = metric_join.similar_documents(spark, frame(spark, [(i, t, "x") for i, t in enumerate([*texts, texts[7] + " a"])]), 3, 90)
    assert {r.doc_id: r.component_id for r in rows.collect()} == {**{i: i for i in range(300)}, 300: 7}
    assert tables["carriers"].count() < 30


def test_near_copies_are_dropped_without_comparing_unrelated_documents(spark, monkeypatch):
    pick, tables, write = random.Random(9), {}, metric_join.written
    monkeypatch.setattr(metric_join, "written", lambda s, rows, label: tables.setdefault(label, write(s, rows, label)))
    texts = [" ".join(pick.choices("abcdefgh", k=600)) for _ in range(2000)]
    docs = frame(spark, [(i, t, "x") for i, t in enumerate([*texts, texts[7] + " a"])])
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == set(range(2000))
    assert tables["carriers"].count() < 100


def test_versions_of_one_text_need_few_edges_to_meet(spark, monkeypatch):
    pick, graphs, connect = random.Random(11), [], metric_join.connected_components
    monkeypatch.setattr(metric_join, "connected_components", lambda s, edges: graphs.append(edges) or connect(s, edges))
    text, rows = [f"w{i}" for i in range(300)], []
    for i in range(300):
        version = list(text)
        for at in pick.sample(range(300), 12):
            version[at] = f"v{pick.randrange(40)}"
        rows.append((i, " ".join(version), "x"))
    metric_join.similar_documents(spark, frame(spark, rows), 5, 80)
    assert graphs[0].where("a <> b").distinct().count() <= 4 * len(rows)


def test_components_of_chains_and_stars(spark):
    pick = random.Random(12)
    names = pick.sample(range(-10 ** 12, 10 ** 12), 400)
    chain = [(i, i + 1) for i in range(200)]
    star = [(names[0], name) for name in names[1:200]]
    loose = [(names[i], names[i + 1]) for i in range(200, 399)]
    found = components.connected_components(spark, spark.createDataFrame([*chain, *star, *loose, (5, 5)], "a long, b long"))
    assert dict(map(tuple, found.collect())) == {
        **dict.fromkeys(range(201), 0), **dict.fromkeys(names[:200], min(names[:200])),
        **dict.fromkeys(names[200:], min(names[200:]))}


def test_repeated_passages_equal_brute_force(spark, docs):
    words = {i: (t or "").encode().split() for i, t, _ in docs}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j:j + 13]), i)
    for r in phrase_dedup.remove_repeats(spark, frame(spark, docs)).collect():
        w = words[r.doc_id]
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < r.doc_id for k in range(j, j + 13)}
        assert r.text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone) and r.n_removed == len(gone)


def test_packing_keeps_every_id_once(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    end = "<|endoftext|>"
    docs = [*docs[:-1], *((1000 + i, text, "x") for i, text in enumerate(
        [end, f"one {end} two", f"a{end}{end}\n\n {end}  b", f"<|endoftext|{end}|>", "<|ENDOFTEXT|> <|endoftext"]))]
    rows = packing.pack_documents(frame(spark, docs), path, size=256, open_windows=4).collect()
    parts, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        parts[r.doc_id].append((r.start, r.ids))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in docs:
        ids = np.frombuffer(b"".join(raw for _, raw in sorted(parts[i])), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 256


def test_pieces_equal_the_original_library_and_decode_back():
    codec = pieces.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["", " ", "a  b\n\tc ", "naïve 漢字 🙂 words", "x" * 500]:
        codec.verify(text)
        assert codec.decode(codec.encode([text])[0]) == text


def test_pieces_are_found_on_the_thread_of_the_task():
    codec = pieces.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [" ".join(f"word{i}x{j}" for j in range(100)) for i in range(200)]
    process, thread = time.process_time(), time.thread_time()
    codec.encode(texts)
    process, thread = time.process_time() - process, time.thread_time() - thread
    assert thread > 0.7 * process


def test_secrets_and_their_redaction(spark):
    share_package(spark)
    key, code = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    text = f"é token = \"{code}\" and {key}"
    table = spark.createDataFrame([(1, text), (2, None), (3, "password: short1"), (4, "password=abc")], "doc_id long, text string")
    found = secret_grammar.find_secrets(spark, table)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in found.collect()}
    assert [k for k, _, _ in spans[1]] == ["assign", "hex", "access"] and len(spans[3]) == 1 and spans[2] == spans[4] == []
    clean = {r.doc_id: r.text for r in secret_grammar.redact(spark, table, found).collect()}
    assert clean[1].startswith("é [secret]") and key not in clean[1] and clean[2] is None and clean[4] == "password=abc"


def test_languages_and_texts_without_letters(spark):
    share_package(spark)
    rows = [(i, f"the house and the river {i}" if i % 2 else f"das haus und der fluss {i}", "en" if i % 2 else "de") for i in range(40)]
    model = language_id.train(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "The rivers"), (2, "Flüsse und Häuser"), (3, "12 3!"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(spark, asked, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_a_rare_language_is_learned_and_leaves_the_frequent_ones_alone(spark):
    share_package(spark)
    pick = random.Random(4)
    words = {lang: ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(300)]
             for lang, letters in (("aa", "abcdefghij"), ("bb", "fghijklmno"), ("rare", "klmnopqrst"))}

    def text(lang):
        return " ".join(pick.choices(words[lang], k=30))

    langs = ["aa", "bb"] * 3000 + ["rare"] * 2
    model = language_id.train(spark, spark.createDataFrame(
        [(i, text(lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string"), sample=200)
    asked = ["aa", "bb", "rare"] * 50
    assert model.languages == ["aa", "bb", "rare"]
    assert model.predict([text(lang) for lang in asked])[0] == asked


def test_empty_tables(spark):
    share_package(spark)
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert exact_dedup.exact_duplicates(spark, none).count() == 0
    assert metric_join.similar_documents(spark, none).count() == 0
    assert phrase_dedup.remove_repeats(spark, none).count() == 0
    assert secret_grammar.find_secrets(spark, none).count() == 0
    assert language_id.identify(spark, none, language_id.train(spark, none)).count() == 0
    assert line_labels.judge(spark, none, line_labels.train(spark, none)).count() == 0


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>t</title></head><body><nav><a>Home</a></nav><header>Site</header>
    <article><h1>A &amp; B</h1><p>First <b>long</b> paragraph of the text.<p>Short.<div class="ad">Buy</div>
    <section class="comments">me too</section></article><footer>end</footer>"""
    assert main_text(page) == "A & B First long paragraph of the text. Short."
    assert main_text(None) == main_text("<p>") == ""


STORY = "A long paragraph of plain text that tells the story."


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "no-sidebar", "search-page", "share", "related", "menu-open"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_keeps_an_article_in_a_wrapper_named_like_an_aside(name, tag):
    page = f"""<body><div class="{name}"><{tag} class="{name}"><h1>Title</h1><p>{STORY}</p><div class="ad">Buy</div></{tag}>
    <div class="sidebar">Links</div></div><div>Imprint</div></body>"""
    assert main_text(page) == f"Title {STORY}"


def test_main_text_keeps_headline_lead_and_sibling_articles():
    assert main_text(f"<body><main><h1>Title</h1><p>Lead.</p><article><p>{STORY * 9}</p></article></main>") == f"Title Lead. {STORY * 9}"
    assert main_text(f"<body><p>Top</p><h1>Title</h1><p>Lead.</p><article><p>{STORY * 9}</p></article>") == f"Title Lead. {STORY * 9}"
    parts = ["a" * 2000, *["b" * 150] * 10]
    second = "".join(f"<p>{part}</p>" for part in parts[1:])
    assert main_text(f"<body><article><p>{parts[0]}</p></article><article>{second}</article></body>") == " ".join(parts)


def test_main_text_leaves_out_comments_and_teasers_that_are_articles():
    page = f"""<body><main><article><h1>Title</h1><p>{STORY}</p></article>
    <section class="related"><h2>More</h2><article><h3><a href="/other">Another story</a></h3></article></section>
    <div id="comments"><article class="comment"><p>me too</p></article></div></main></body>"""
    assert main_text(page) == f"Title {STORY}"


def test_pipeline_stages_treat_rows_without_or_with_repeated_ids_as_documents_of_their_own(spark):
    pick = random.Random(8)
    one, two, three, four = (" ".join(f"w{pick.randrange(9999)}" for _ in range(80)) for _ in range(4))
    rows = [(None, one), (None, two), (None, one.upper()), (7, two), (7, three), (7, four), (3, three + " more"), (None, None)]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)

    def left(stage, docs):
        return collections.Counter((r.doc_id, (r.text or "").lower()) for r in stage(spark, docs, "").collect())

    assert left(corpus_pipeline.drop_exact_copies, table) == collections.Counter(
        [(None, one), (7, two), (7, three), (7, four), (3, three + " more"), (None, "")])
    assert left(corpus_pipeline.drop_near_copies, table) == collections.Counter(
        [(None, one), (7, two), (7, four), (3, three + " more"), (None, "")])
    # Made-up credentials at different places of texts with the same id.
    secret = [(i, f"{'x' * n} password=made{n}up") for n, i in enumerate([None, None, 5, 5])]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in secret], "doc_id long, text string, n_chars long")
    assert left(corpus_pipeline.redact_secrets, table) == collections.Counter(
        (i, f"{'x' * n} [secret]") for n, i in enumerate([None, None, 5, 5]))
