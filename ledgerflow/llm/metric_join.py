"""Exact similarity join of documents in the metric space of shingle sets.

The Jaccard distance of word-shingle sets is a metric. Unrelated documents are
all about equally far apart, so pivots cannot part them; an exact step brings
related ones together first. The range of shingle hashes is cut into more parts
than linked sets can have differences, so in some parts both hold exactly the
same shingles. The content of a part is a key. A linked partner lacks at most a
fixed number of a document's keys, so of any more than that, taken in one order
for all documents, both must hold one in common. Keys found in the fewest
documents come first, and documents that meet under one form a family. A key
stands for several shingles, so unrelated documents hardly ever meet, even in a
corpus so large that most single shingles occur in many documents.

Within a family, pivots create Voronoi regions: each point goes to its nearest
pivot, and also to any region that the triangle inequality cannot rule out,
whose pivot is at most two thresholds further away. Regions are joined
recursively and exactly. Points already connected need no further comparison,
so groups of copies cost about one pass each instead of all their pairs.

Versions of one text lie too close together for regions. They are described by
what sets them apart from a centre, the shingles that most of them have. How far
two points are from each other follows from their distances to the centre and
from the differences they have in common, which are few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.exchange import PARCEL, RANGE, TEXT, by_range, opened, parcels, runs
from ledgerflow.llm.tables import small_or_shuffled, written
from ledgerflow.llm.text import U64, mix, signed, slices, split_words, window_hashes

LEAF = 64
PIVOTS = 8
# Points of all regions together, as a multiple of the points dealt into them, up to which regions are used.
OVERLAP = 1.5
# Shingles and points that one task joins at a time; larger families are joined block by block.
BLOCK_SHINGLES, BLOCK_POINTS = 1 << 20, 8192

# Documents of one parcel from which a key counts as frequent everywhere.
FREQUENT = 256
NO_ID = (1 << 63) - 1


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    text = split_words(column, lower=True)
    whole = window_hashes(text.hashes, words)
    for first, last in zip(text.first[:-1], text.first[1:]):
        if last - first >= words:
            yield np.unique(whole[first:last - words + 1])
        else:
            yield window_hashes(text.hashes[first:last], last - first) if last > first else np.zeros(0, U64)


def point(shingles: np.ndarray) -> np.uint64:
    """One number for a whole set, equal for equal sets."""
    return mix(np.sum(mix(shingles), dtype=U64, keepdims=True) + U64(len(shingles)))[0]


class Routing:
    """Keys under which any two different sets with at least ``percent`` per cent Jaccard similarity can meet.

    Sizes are dealt into classes so wide that linked sets are in the same class
    or in neighbouring ones. A set has keys for two levels: one shared with the
    class below, one with the class above. Of each level, a linked partner lacks
    at most a known number of keys. The few sets that have no more keys than
    that also send all their single shingles, so that two such sets meet too.
    The last two bits of a key tell its kind: an even or odd level, or a shingle.
    """

    KINDS = 3

    def __init__(self, percent: int):
        self.percent = percent
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(100 * bounds[-1] // percent + 1)
        self.bounds = np.array(bounds)

    def keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The keys of sorted sets, the number of the set that each belongs to, and by set and kind how many keys
        there are and how many of them a linked partner may lack."""
        sizes = np.array([len(s) for s in sets], np.int64)
        shingles, owner = np.concatenate([np.zeros(0, U64), *sets]), np.repeat(np.arange(len(sets)), sizes)
        mixed = mix(shingles)
        own = np.maximum(np.searchsorted(self.bounds, sizes, side="right") - 1, 0)
        sent, lack = np.zeros((2, len(sets), self.KINDS), np.int64)
        keys, owners, short = [], [], np.zeros(len(sets), bool)
        for level in (own, own + 1):
            # Differences between linked sets of which the smaller one is in the lower class; with none they are equal.
            most = (100 - self.percent) * (self.bounds[level] - 1) // self.percent
            parts = (most + most // 4 + 2).astype(U64)
            used = np.flatnonzero(most[owner] > 0)
            if not len(used):
                continue
            at = owner[used]
            part = (shingles[used] >> U64(32)) * parts[at] >> U64(32)
            starts = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (at[1:] != at[:-1]))))
            at, kind = at[starts], level % 2
            content = np.add.reduceat(mixed[used], starts) + mix(level.astype(U64) + U64(1))[at]
            keys.append(mix(content) & ~U64(3) | kind[at].astype(U64))
            owners.append(at)
            rows, count = np.arange(len(sets)), np.bincount(at, minlength=len(sets))
            sent[rows, kind] = count
            lack[rows, kind] = np.minimum(most, (100 - self.percent) * sizes // self.percent)
            short |= (count > 0) & (count <= lack[rows, kind])
        single = short[owner]
        keys.append(mix(shingles[single] + U64(1)) & ~U64(3) | U64(2))
        owners.append(owner[single])
        sent[short, 2], lack[short, 2] = sizes[short], (sizes * (100 - self.percent) // 100)[short]
        return np.concatenate(keys), np.concatenate(owners), sent, lack


class Family:
    """Exact links among the points of one family, as a union of connected points."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = codes.astype(np.int32)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.marks = np.zeros(int(codes.max()) + 1, np.int32)
        self.root = np.arange(len(sets))
        self.percent = percent

    def _shared(self, pivot: int, points: np.ndarray) -> np.ndarray:
        """Shingles that each point shares with the pivot."""
        own = self.codes[self.starts[pivot]:self.starts[pivot] + self.sizes[pivot]]
        self.marks[own] = 1
        codes, starts = self._codes(points)
        shared = np.add.reduceat(self.marks[codes], starts)
        self.marks[own] = 0
        return shared

    def _codes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of the points one after the other, and where each point starts."""
        if len(points) == len(self.sizes):
            return self.codes, self.starts
        sizes = self.sizes[points]
        starts = np.cumsum(sizes) - sizes
        return self.codes[np.arange(sizes.sum()) + np.repeat(self.starts[points] - starts, sizes)], starts

    def _connect(self, point: int, points: np.ndarray, shared: np.ndarray, union: np.ndarray) -> None:
        """Join the point with those of the points that are within the threshold."""
        linked = np.unique(self.root[points[100 * shared >= self.percent * union]])
        if len(linked) > 1 or (len(linked) and linked[0] != self.root[point]):
            linked = np.union1d(linked, self.root[[point]])
            self.root[np.isin(self.root, linked)] = linked[0]

    def distances(self, pivot: int, points: np.ndarray) -> np.ndarray:
        """Jaccard distances to the pivot; points within the threshold are joined with it."""
        shared = self._shared(pivot, points)
        union = self.sizes[points] + self.sizes[pivot] - shared
        self._connect(pivot, points, shared, union)
        return 1 - shared / union

    def join(self) -> np.ndarray:
        """Connect all linked points; returns for each the first point of its component."""
        pending = [np.arange(len(self.sizes))]
        reach = 2 * (100 - self.percent) / 100 + 1e-9
        while pending:
            points = pending.pop()
            if len(points) > LEAF:
                pivots = points[np.linspace(0, len(points) - 1, PIVOTS).astype(int)]
                far = np.array([self.distances(p, points) for p in pivots])
                near = far.min(axis=0)
                rest = ~np.isin(points, pivots)
                regions = [points[rest & (row - near <= reach)] for row in far]
                # Regions that overlap much would repeat the work at every level.
                if max(map(len, regions)) <= 0.7 * len(points) and sum(map(len, regions)) <= OVERLAP * len(points):
                    pending += [r for r in regions if len(r) > 1]
                    continue
                points = points[rest]
            self._join_by_differences(points)
        return self.root

    def _join_by_differences(self, points: np.ndarray) -> None:
        """Compare each point with all others by their differences from the points' centre."""
        if len(np.unique(self.root[points])) == 1:
            return
        count, sizes = len(points), self.sizes[points]
        _, codes = np.unique(self._codes(points)[0], return_inverse=True)
        owner = np.repeat(np.arange(count), sizes)
        central = 2 * np.bincount(codes) > count
        column = np.cumsum(central) - 1
        inside = central[codes]
        lacking = np.ones((count, int(central.sum())), bool)
        lacking[owner[inside], column[codes[inside]]] = False
        lacks, lacked = np.nonzero(lacking)
        owner = np.concatenate((owner[~inside], lacks))
        codes = np.concatenate((codes[~inside], np.flatnonzero(central)[lacked]))
        differences = np.bincount(owner, minlength=count)

        # Differences of a single point are in common with no other.
        times = np.bincount(codes, minlength=len(central))
        owner, codes = owner[times[codes] > 1], codes[times[codes] > 1]
        having = owner[np.argsort(codes, kind="stable")]
        ends = np.cumsum(np.where(times > 1, times, 0))
        codes = codes[np.argsort(owner, kind="stable")]
        last = np.cumsum(np.bincount(owner, minlength=count))

        # All that are not connected with the innermost point are compared with every point.
        order = np.argsort(differences, kind="stable")
        for at in order:
            if at != order[0] and self.root[points[at]] == self.root[points[order[0]]]:
                continue
            own = codes[last[at - 1] if at else 0:last[at]]
            others = [having[end - n:end] for end, n in zip(ends[own].tolist(), times[own].tolist())]
            common = np.bincount(np.concatenate(others), minlength=count) if others else 0
            apart = differences + differences[at] - 2 * common
            both = sizes + sizes[at]
            self._connect(points[at], points, (both - apart) // 2, (both + apart) // 2)


def similar_documents(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs (doc_id, text).

    Two documents link when their sets of distinct ``words``-word shingles have
    at least ``percent`` per cent Jaccard similarity; component_id is the
    smallest doc_id reachable by links. A-Z count as a-z. A text with fewer
    words is one shingle; one without words, or null, links with nothing.
    Repeated rows are linked like any equal texts; a null doc_id is larger than all others.
    """
    texts = docs.selectExpr(f"coalesce(cast(doc_id as long), {NO_ID}) doc_id", "cast(text as string) text")
    routing = Routing(percent)
    spares = [f"spare{kind}" for kind in range(routing.KINDS)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words))
            _, _, sent, lack = routing.keys(sets)
            # Of a kind's keys, as many as this can be left out and one in common with every linked partner remains.
            spare = sent - lack - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(signed(np.array([point(s) for s in sets], U64))), pa.array(sent.sum(axis=1)),
                 *(pa.array(spare[:, kind]) for kind in range(routing.KINDS))],
                names=["doc_id", "size", "point", "sent", *spares])

    measured = written(spark, texts.mapInArrow(
        measure, f"doc_id long, size long, point long, sent long, {', '.join(f'{s} long' for s in spares)}"), "points")
    buckets = 1 + (measured.agg(F.sum("sent")).first()[0] or 0) // RANGE

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT):
            dealt = []
            for part in slices(iter([batch]), "text"):
                keys, owner, _, _ = routing.keys(list(shingle_sets(part.column("text"), words)))
                dealt.append((keys, part.column("doc_id").to_numpy()[owner]))
            keys, docs = map(np.concatenate, zip(*dealt))
            order = np.argsort(keys, kind="stable")
            keys, docs = keys[order], docs[order]
            first = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
            times = np.diff(np.append(np.flatnonzero(first), len(keys)))
            # A very frequent key is answered here, and one mark tells the other tasks.
            frequent = np.repeat(times >= FREQUENT, times)
            sent = first | ~frequent
            yield parcels(keys[sent], docs[sent], frequent[sent], buckets)
            yield parcels(keys[frequent], docs[frequent], frequent[frequent], buckets, answered=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for answered, keys, docs, marks in opened(batches):
            times = np.full(len(keys), FREQUENT)
            if not answered:
                starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                length = np.diff(np.append(starts, len(keys)))
                marked = np.maximum.reduceat(marks, starts) > 0
                times = np.repeat(np.where(marked, FREQUENT, np.minimum(length, FREQUENT)), length)
                keep = (times > 1) & (marks == 0)
                keys, docs, times = keys[keep], docs[keep], times[keep]
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(signed(keys)), pa.array(times, pa.int64())],
                                             names=["doc_id", "key", "times"])

    shared = by_range(texts.mapInArrow(deal, PARCEL)).mapInArrow(count, "doc_id long, key long, times long")
    # Keys of no other document are known to be lacking; the next ones, rarest first, must hold a common one.
    rarest = F.sort_array(F.collect_list(F.struct("times", "key")))
    most = F.size("keys") - F.element_at(F.array(*spares), F.col("kind") + 1)
    kind = F.col("key").bitwiseAND(3).cast("int").alias("kind")
    meeting = written(spark, shared.groupBy("doc_id", kind).agg(rarest.alias("keys"))
                      .join(measured, "doc_id").where(most > 0)
                      .select("point", F.explode(F.slice("keys", F.lit(1), most.cast("int"))).alias("key"))
                      .select("point", "key.key").distinct(), "meeting")
    lowest = meeting.groupBy("key").agg(F.min("point").alias("lowest"), F.count("*").alias("points")).where("points > 1")
    # A point meets the lowest one under each of its keys. Tied to the least of these, they need few edges.
    met = meeting.join(lowest, "key").groupBy("point").agg(F.collect_set("lowest").alias("met"))
    families = connected_components(spark, met.select(
        F.explode(F.array_union("met", F.array("point"))).alias("a"), F.array_min("met").alias("b")))

    carriers = written(spark, measured.where("size > 0").groupBy("point").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size")).join(
        families, F.col("point") == F.col("node")).select("doc_id", "point", "size", F.col("root").alias("family")), "carriers")
    blocks = carriers.groupBy("family").agg(F.ceil(F.greatest(
        F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_POINTS)).alias("blocks"))
    mine, other = F.pmod(F.xxhash64("point"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = written(spark, carriers.join(blocks, "family").select("*", mine.alias("mine"), other.alias("other")).select(
        "doc_id", "point", "family", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")), "regions")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words))
            # Another text under the same doc_id is another point.
            own = pa.array(signed(np.array([point(s) for s in sets], U64)) == batch.column("point").to_numpy())
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("point", "family", "i", "j")), packed],
                                             names=["point", "family", "i", "j", "shingles"]).filter(own)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in runs(batches, ["family", "i", "j"]):
            if family.num_rows > 1:
                points = family["point"].to_numpy()
                root = Family([np.frombuffer(s, U64) for s in family["shingles"].to_pylist()], percent).join()
                moved = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(points[moved]), pa.array(points[root[moved]])],
                                                 names=["a", "b"])

    member = texts.join(small_or_shuffled(placed), "doc_id").select("text", "point", "family", "i", "j")
    links = member.mapInArrow(sets_of, "point long, family long, i long, j long, shingles binary") \
        .repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "point").mapInArrow(link, "a long, b long")
    joined = connected_components(spark, links)

    first = measured.where("size > 0").groupBy("point").agg(F.min("doc_id").alias("first"))
    named = first.join(joined, F.col("point") == F.col("node"), "left") \
        .select("point", "first", F.coalesce("root", "point").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    component = named.join(smallest, "root").select("point", "component_id")
    return measured.join(component, "point", "left").select(
        F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
