"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stored(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.parquet(path)


def _digest(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them (or on the node itself, if smaller)."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = edges.join(lowest, "u")
    if larger_only:
        return hung.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = hung.where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps that hang a node's neighbours on the smallest of them
    (first the larger neighbours, then the smaller ones) until nothing moves.
    The number of rounds grows with the logarithm of the graph, no step makes
    more edges than it read, and only minima per node are grouped, so a node
    with very many links is no burden on one task.  Each round is written
    under ``work``, a folder that all executors share.  An edge from a node to
    itself and repeated edges change nothing; no edges give no rows.
    """
    spark = edges.sparkSession
    pairs = edges.where(F.col("a") != F.col("b"))
    now = _stored(
        spark, pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{work}/0"
    )
    seen, turn = _digest(now), 0
    while seen[0]:
        turn += 1
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = _stored(spark, _star(_star(both, True).distinct(), False).distinct(), f"{work}/{turn}")
        last, seen = seen, _digest(now)
        if last == seen:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
