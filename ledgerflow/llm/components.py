"""Connected components of a graph held in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), two longs; root is the component's smallest node.

    Every step merges each node into the first of its neighbours and itself, in
    the order of a hash, and keeps only edges between merged nodes. The graph
    shrinks by a good part each time, long chains too, so all steps together
    cost little more than the first. Each step is an aggregation and joins over
    written tables: no node gathers its neighbours in one place. No edges give
    an empty table.
    """
    # Both directions come from one evaluation: edges may be other ones, equally right, when computed again.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = written(spark, edges.where("a <> b").select(ways.alias("way")).select("way.*").distinct(), "edges")
    merges = []
    while not merges or both.head(1):
        first = F.least(F.min(F.struct(F.xxhash64("b"), F.col("b").alias("node"))),
                        F.struct(F.xxhash64("a"), F.col("a").alias("node")))
        merged = written(spark, both.groupBy("a").agg(first.alias("first")).select(
            F.col("a").alias("node"), F.col("first.node").alias("root")), "merged")
        merges.append(merged)
        both = written(spark, both.join(merged, both.a == merged.node).select(F.col("root").alias("a"), "b")
                       .join(merged, F.col("b") == merged.node).select("a", F.col("root").alias("b"))
                       .where("a <> b").distinct(), "edges")
    labels = merges.pop()
    while merges:
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("last"))
        labels = merges.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    labels = written(spark, labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("smallest"))
    return written(spark, labels.join(smallest, "root").select("node", F.col("smallest").alias("root")), "labels")
