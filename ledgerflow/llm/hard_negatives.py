"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The score is the inner product of whole-numbered vectors. The candidates are
divided into parts by a hash of their id, and every anchor visits every part.
A part is searched through a cover tree over its vectors. One more component
gives all of them the same length, so that nearness in the tree means a high
inner product: a node at distance ``r`` or less from its members changes the
product with an anchor by at most ``r`` times the anchor's length. The search
takes the most promising node first, passes by nodes whose products all lie
outside the wanted windows or below what was found already, and computes exact
products in the leaves. The best rows of all parts are then compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.session import default_parallelism

# Candidates of one tree: about 32 MB of vectors with 64 components.
PART_ROWS = 1 << 17
# Rows of a leaf, and the factor by which covering radii shrink from level to level.
LEAF_ROWS, SHRINK = 256, 1.3
# Centres of one level of a node; what they leave uncovered joins the nearest one.
MOST_CENTRES = 64
# Anchors that descend a tree together.
TOGETHER = 512


@dataclass
class Node:
    """A centre, how far the members of the node lie from it at most, and its children or leaf rows."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - centre) ** 2).sum(1), 0))


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A cover tree over ``rows`` of ``points``; the first row of each node is its centre.

    The children of a node are centred on rows that lie further apart than the
    level's covering radius, which shrinks until a node fits into a leaf or all
    of its rows are equal. Each node keeps the radius it really has.
    """
    root = Node(points[rows[0]], 0.0, rows)
    waiting = [(root, distances(points[rows], root.centre))]
    while waiting:
        node, away = waiting.pop()
        node.radius = float(away.max())
        if len(node.rows) <= LEAF_ROWS or node.radius == 0:
            continue
        cover = node.radius / SHRINK
        nearest, owner, centres = away.copy(), np.zeros(len(away), int), [0]
        while nearest.max() > cover and len(centres) < MOST_CENTRES:
            centres.append(int(nearest.argmax()))
            d = distances(points[node.rows], points[node.rows[centres[-1]]])
            closer = d < nearest
            nearest[closer], owner[closer] = d[closer], len(centres) - 1
        for k, centre in enumerate(centres):
            members = np.flatnonzero(owner == k)
            members = np.concatenate([[centre], members[members != centre]])
            child = Node(points[node.rows[centre]], 0.0, node.rows[members])
            node.children.append(child)
            waiting.append((child, nearest[members]))
        node.rows = node.rows[:0]
    return root


class Part:
    """The candidates of one part, ready to be searched."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.repeats = int(np.unique(ids, return_counts=True)[1].max())
        squares = (self.vectors**2).sum(1)
        self.longest = float(np.sqrt(squares.max()))
        points = np.column_stack([self.vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.root = cover_tree(points, np.arange(len(ids)))

    def first_of_each_label(self, rows: np.ndarray, most: int) -> np.ndarray:
        """Those of equal vectors that can be among the ``most`` best: they tie, so that the smallest ids win."""
        rows = rows[np.lexsort((rows, self.labels[rows]))]
        labels = self.labels[rows]
        return rows[np.arange(len(rows)) - np.searchsorted(labels, labels) < most + self.repeats]

    def best(self, anchors: "Anchors", same_label: bool, most: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, window, row, score) of the ``most`` highest scores within each window of each anchor."""
        queries, low, high = anchors.vectors, anchors.low, anchors.high
        length = np.sqrt((queries**2).sum(1))
        # Sums up to 2**24 are exact in single precision, which is faster; up to 2**53 in double.
        kind = np.float32 if length.max() * self.longest < 1 << 24 else np.float64
        fast = queries.astype(kind)
        n, windows = low.shape
        floor = low.copy()
        kept = [np.zeros(0, np.int64)] * 4

        def bounds(node: Node, who: np.ndarray) -> tuple[float, np.ndarray]:
            """Which of the anchors the node can still serve, and the highest product it can hold for them."""
            middle = queries[who] @ node.centre[:-1]
            # The slack covers rounding in distances.
            slack = node.radius * length[who] * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
            open_ = ((middle + slack)[:, None] >= floor[who]) & ((middle - slack)[:, None] <= high[who])
            useful = open_.any(1)
            return float((middle + slack)[useful].max()) if useful.any() else 0.0, who[useful]

        first, who = bounds(self.root, np.arange(n))
        queue = [(-first, 0, self.root, who)] if len(who) else []
        made = 1
        while queue:
            _, _, node, who = heapq.heappop(queue)
            _, who = bounds(node, who)
            if not len(who):
                continue
            for child in node.children:
                promise, some = bounds(child, who)
                if len(some):
                    heapq.heappush(queue, (-promise, made, child, some))
                    made += 1
            members = self.first_of_each_label(node.rows, most) if node.radius == 0 else node.rows
            for at in range(0, len(members), 4 * LEAF_ROWS):
                rows = members[at:at + 4 * LEAF_ROWS]
                scores = (fast[who] @ self.vectors[rows].astype(kind).T).astype(np.float64)
                alike = self.labels[rows] == anchors.labels[who][:, None]
                allowed = (alike & (self.ids[rows] != anchors.ids[who][:, None])) if same_label else ~alike
                found = [kept]
                for w in range(windows):
                    a, r = np.nonzero(allowed & (scores >= floor[who, w][:, None]) & (scores <= high[who, w][:, None]))
                    found.append([who[a], np.full(len(a), w), rows[r], scores[a, r].astype(np.int64)])
                if any(len(f[0]) for f in found[1:]):
                    kept = highest([np.concatenate(c) for c in zip(*found)], windows, most)
                    slot = kept[0] * windows + kept[1]
                    full = np.flatnonzero(np.bincount(slot, minlength=n * windows) == most)
                    last = np.searchsorted(slot, full, side="right") - 1
                    floor.reshape(-1)[full] = kept[3][last]
        yield kept[0], kept[1], kept[2], kept[3]


def highest(found: list[np.ndarray], windows: int, most: int) -> list[np.ndarray]:
    """The ``most`` best of every (anchor, window), in their order; equal scores go by the smaller row."""
    slot = found[0] * windows + found[1]
    order = np.lexsort((found[2], -found[3], slot))
    slot = slot[order]
    place = np.arange(len(slot)) - np.searchsorted(slot, slot)
    return [c[order][place < most] for c in found]


@dataclass
class Anchors:
    """Anchors with the score windows in which each of them looks for rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def stacked(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as a matrix; missing components are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def nearest_in_parts(spark: SparkSession, rows: DataFrame, anchors: DataFrame, parts: int, width: int, same_label: bool,
                     most: int) -> DataFrame:
    """The ``most`` best rows of every part for each window of each anchor: (anchor_id, window, id, score).

    ``anchors`` carry arrays ``low`` and ``high`` with the bounds of their
    windows. In every part the candidates come first, then the anchors stream by.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        part, number = None, None
        for batch in batches:
            at = 0
            keys = batch.column("part").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1].astype(int)) != 0)) + 1
            for to in [*cuts, batch.num_rows]:
                piece, at = batch.slice(at, to - at), to
                if not piece.num_rows:
                    continue
                if piece.column("part")[0].as_py() != number:
                    number, part, held = piece.column("part")[0].as_py(), None, []
                if not piece.column("is_anchor")[0].as_py():
                    held.append(piece)
                    continue
                if held:
                    all_ = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    part, held = Part(all_.column("id").to_numpy(), all_.column("label").to_numpy(),
                                      stacked(all_.column("vector"), width)), []
                if part is None:
                    continue
                for start in range(0, piece.num_rows, TOGETHER):
                    some = piece.slice(start, TOGETHER)
                    windows = max(some.column("low").value_lengths().to_pylist())
                    asked = Anchors(some.column("id").to_numpy(), some.column("label").to_numpy(),
                                    stacked(some.column("vector"), width), *limits(some, windows))
                    for who, window, row, score in part.best(asked, same_label, most):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c) for c in (asked.ids[who], window, part.ids[row], score)],
                            names=["anchor_id", "window", "id", "score"])

    none = F.lit(None).cast("array<double>")
    spread = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("is_anchor"), "id", "label",
                         "vector", none.alias("low"), none.alias("high"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                            F.lit(True).alias("is_anchor"), "id", "label", "vector", "low", "high")
    return (spread.unionByName(asking).repartitionById(parts, "part").sortWithinPartitions("part", "is_anchor")
            .mapInArrow(search, "anchor_id long, window long, id long, score long"))


def limits(batch: pa.RecordBatch, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every anchor's windows; an anchor with fewer windows gets empty ones."""
    lengths = batch.column("low").value_lengths().to_numpy(zero_copy_only=False)
    low, high = stacked(batch.column("low"), windows), stacked(batch.column("high"), windows)
    missing = np.arange(windows) >= lengths[:, None]
    low[missing], high[missing] = np.inf, -np.inf
    return low, high


def best_of_all(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of all parts with their ``place`` from 1 on; ties go by the smaller id."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def mine(spark: SparkSession, vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, scale: int = 256, part_rows: int = PART_ROWS) -> DataFrame:
    """Hard negatives for rows (id, label, vector) that the condition ``is_anchor`` selects.

    Components count as ``floor(scale * x)``. The positives of an anchor are the
    ``positives`` best other rows of its label. For each of them come the
    ``negatives`` best rows of other labels that score at most as high as it,
    and at least ``least_percent`` percent of that. Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part. Missing components of shorter vectors are 0. Equal
    scores go by the smaller id; a repeated id counts as often as it occurs as
    a candidate and once as an anchor. An empty table gives no rows, and other columns are
    ignored. Scores must stay below 2**53.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = written(spark, vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector")), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    parts = max(-(-size.n // part_rows), min(default_parallelism(spark) or 1, -(-size.n // (4 * LEAF_ROWS))), 1)
    anchors = rows.where(is_anchor).dropDuplicates(["id"])
    everything = [F.array(F.lit(float(limit))).alias(name) for name, limit in (("low", "-inf"), ("high", "inf"))]
    alike = nearest_in_parts(spark, rows, anchors.select("*", *everything), parts, size.width or 0, True, positives)
    best = written(spark, best_of_all(alike, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "place"), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(
        F.struct("place", "positive_score"))).alias("_of")).select(
        "id", F.transform("_of", lambda p: F.ceil(p.positive_score * least_percent / 100).cast("double")).alias("low"),
        F.transform("_of", lambda p: p.positive_score.cast("double")).alias("high"))
    others = nearest_in_parts(spark, rows, anchors.join(windows, "id"), parts, size.width or 0, False, negatives)
    return best_of_all(others, negatives).withColumnRenamed("place", "rank").join(
        best.withColumn("window", F.col("place").cast("long") - 1), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
