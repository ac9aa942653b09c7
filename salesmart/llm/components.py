"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesmart.session import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that edges lead to, for every node with an edge.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node known around it, until no edge changes; the number of
    rounds grows with the logarithm of the graph's size. Every step is stored,
    so a node with very many edges is split in the joins. Edges with a null
    end and loops are ignored: a node with a loop alone isn't returned.
    """
    edges = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    )
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(around.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        larger = stored(around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = stored(larger.groupBy("a").agg(F.min("b").alias("low")))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("low", "b")).distinct())
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
