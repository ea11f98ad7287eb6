"""Credentials in texts: fixed patterns, and a grammar of credential formats learned from their finds.

The patterns find assigned values, access keys and long hexadecimal strings.
Their values are the labelled examples from which probabilistic automata are
inferred: a prefix tree over character classes whose states are merged while a
Hoeffding bound finds their continuations compatible. Every other token as long
as the shortest example is scored by how much likelier its format is under a
credential automaton than under the automaton of ordinary tokens.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import small_or_shuffled, written
from ledgerflow.llm.text import slices

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{6,}")
# Formats: digits, hexadecimal and other letters by case, punctuation of tokens as it is, all else a blank.
FORMATS = bytes(ord("d") if c in b"0123456789" else ord("x") if c in b"abcdef" else ord("X") if c in b"ABCDEF" else
                ord("l") if 97 <= c <= 122 else ord("L") if 65 <= c <= 90 else c if c in b"+/_.=-" else 32 for c in range(256))
FORMAT = re.compile(rb"[^ ]{6,}")
KINDS = ("assign", "access", "hex")
LEARNED = "format"
_WORDS = ("pass", "secret", "token", "api")
_END = "$"


def find_base(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the fixed patterns, by start and then by kind."""
    found = []
    folded = text.lower()
    if any(word in folded for word in _WORDS):
        found += [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if DIGIT.search(text) or HEX.search(text):
        found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def outside(tokens: Iterable[re.Match], taken: list[tuple[str, int, int, str]]) -> Iterator[re.Match]:
    """The tokens that touch none of the spans already taken; both come by start."""
    at = reach = 0
    for token in tokens:
        while at < len(taken) and taken[at][1] < token.end():
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= token.start():
            yield token


def symbols(value: str) -> str:
    """The format of a value."""
    return value.encode().translate(FORMATS).decode()


class Automaton:
    """A deterministic probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.count: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.times: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in example + _END:
                self.count[state] += 1
                self.times[state][symbol] = self.times[state].get(symbol, 0) + 1
                if symbol == _END:
                    break
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.count)
                    self.count.append(0)
                    self.next.append({})
                    self.times.append({})
                state = self.next[state][symbol]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states continue alike, judged on every state below both."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.count[a], self.count[b]
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.times[a].keys() | self.times[b].keys():
                if abs(self.times[a].get(symbol, 0) / n - self.times[b].get(symbol, 0) / m) > limit:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pending.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree of ``state`` to ``into``."""
        pending = [(into, state)]
        while pending:
            into, state = pending.pop()
            self.count[into] += self.count[state]
            for symbol, times in self.times[state].items():
                self.times[into][symbol] = self.times[into].get(symbol, 0) + times
            for symbol, child in self.next[state].items():
                if symbol in self.next[into]:
                    pending.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        kept, border = [0], [(0, s) for s in sorted(self.next[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            for other in kept:
                if self._compatible(other, state):
                    self.next[parent][symbol] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)
            border = [(k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in kept]

    def log_likelihood(self, string: str) -> float:
        """Log probability of the string and its end; unseen continuations share half a count."""
        state, total = 0, 0.0
        for symbol in string + _END:
            seen = self.times[state].get(symbol, 0) if state is not None else 0
            count = self.count[state] if state is not None else 0
            total += math.log((seen + 0.5 / 64) / (count + 0.5))
            state = self.next[state].get(symbol) if state is not None else None
        return total


class FormatModel:
    """Credential automata by kind against the automaton of ordinary tokens.

    ``margin`` is how much likelier a character must be as part of a credential,
    ``odds`` how many ordinary tokens there may be for each credential.
    """

    def __init__(self, labelled: dict[str, list[str]], ordinary: list[str], margin: float = 0.15, odds: float = 1e4):
        self.credentials = []
        for _, values in sorted(labelled.items()):
            if values:
                forms = [symbols(v) for v in values]
                automaton = Automaton(forms)
                rates = sorted(automaton.log_likelihood(f) / len(f) for f in forms)
                self.credentials.append((automaton, rates[len(rates) // 100] - margin))
        self.ordinary = Automaton(map(symbols, ordinary))
        self.margin, self.evidence = margin, math.log(odds)
        self.least = min((len(v) for values in labelled.values() for v in values), default=0)
        self.judged: dict[bytes, bool] = {}

    def explains(self, form: str) -> bool:
        """Whether a credential format explains ``form`` about as well as its examples, and clearly better than
        the format of ordinary tokens does."""
        if len(form) < self.least or not self.credentials:
            return False
        rates = [(a.log_likelihood(form) / len(form), least) for a, least in self.credentials]
        best = max((rate for rate, least in rates if rate >= least), default=-math.inf)
        gain = best - self.ordinary.log_likelihood(form) / len(form)
        return gain > self.margin and gain * len(form) > self.evidence

    def is_credential(self, form: bytes) -> bool:
        """``explains``, remembering the answers for formats of common length."""
        known = self.judged.get(form)
        if known is None:
            known = self.explains(form.decode())
            if len(form) <= 64:
                if len(self.judged) >= 200_000:
                    self.judged.clear()
                self.judged[form] = known
        return known

    def find(self, text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[int, int]]:
        """Where tokens with the format of a credential stand in ``text``, outside the spans already taken."""
        forms = set(FORMAT.findall(text.encode("utf-8", "replace").translate(FORMATS)))
        found = {form for form in forms if self.is_credential(form)}
        return [m.span() for m in outside(TOKEN.finditer(text), taken)
                if m[0].encode().translate(FORMATS) in found] if found else []


def find_secrets(spark: SparkSession, docs: DataFrame, examples: int = 1500, longest: int = 128) -> DataFrame:
    """doc_id, base and learned of every row of docs (doc_id, text): arrays of (kind, start, end) by start.

    ``base`` holds the fixed patterns' spans and ``learned`` further tokens
    whose format is that of a credential. Positions count code points, ends
    are exclusive. A null or empty text has no spans; repeated rows, and rows
    that share an id or have none, each get their own row; other columns are
    ignored. The grammar is inferred from at most ``examples`` distinct values
    per kind of up to ``longest`` characters; every token of every text that is
    as long as the shortest of them is scored. Without labelled examples nothing
    is learned and ``learned`` is empty.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The values that the patterns find, and some other tokens from a random place of each text."""
        for batch in slices(batches, "text"):
            rows = set()
            for text in filter(None, batch.column("text").to_pylist()):
                found = find_base(text)
                rows.update((kind, value) for kind, _, _, value in found if len(value) <= longest)
                place = zlib.crc32(text.encode("utf-8", "replace")) % len(text)
                rows.update((LEARNED, m[0]) for m in islice(outside(TOKEN.finditer(text, place), found), 4) if len(m[0]) <= longest)
            kinds, values = zip(*sorted(rows)) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], names=["kind", "value"])

    labelled = written(spark, texts.mapInArrow(label, "kind string, value string").distinct(), "secret-examples")

    def sample(kind: str) -> list[str]:
        return [r.value for r in labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value")).limit(examples).collect()]

    model = spark.sparkContext.broadcast(FormatModel({k: sample(k) for k in KINDS}, sample(LEARNED)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text"):
            base, learned = [], []
            for text in batch.column("text").to_pylist():
                found = find_base(text or "")
                base.append([{"kind": k, "start": a, "end": b} for k, a, b, _ in found])
                learned.append([{"kind": LEARNED, "start": a, "end": b} for a, b in model.value.find(text or "", found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, kind), pa.array(learned, kind)],
                                             names=["doc_id", "base", "learned"])

    span = "array<struct<kind string, start long, end long>>"
    return texts.mapInArrow(scan, f"doc_id long, base {span}, learned {span}")


def redact(spark: SparkSession, docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """docs with each found span of ``text`` replaced by ``mask``; overlapping spans count as one.

    ``found`` belongs to docs by doc_id, which must differ from row to row.
    """
    spans = found.where("size(base) + size(learned) > 0").selectExpr(
        "doc_id as __id", "transform(concat(base, learned), s -> struct(s.start, s.end)) as __spans")
    names = docs.columns
    marked = docs.join(small_or_shuffled(written(spark, spans, "redactions").dropDuplicates(["__id"])),
                       F.col("doc_id").eqNullSafe(F.col("__id")), "left")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist()):
                parts, at = [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                texts.append("".join([*parts, text[at:]]) if parts else text)
            kept = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(kept, names=names)

    clean = marked.where("__spans IS NULL").select(docs.columns)
    return clean.unionByName(marked.where("__spans IS NOT NULL").mapInArrow(replace, docs.schema))
