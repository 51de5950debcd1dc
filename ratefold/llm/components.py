"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links(a, b)``; the component is its
    smallest node.

    Alternates two steps until nothing changes: link every larger neighbour to the
    smallest one, then every smaller neighbour and the node itself.  Chains shrink to
    stars in a number of rounds that grows with the logarithm of their length; every
    round is an aggregate and a join, whatever a node's number of links, and is
    written so that a lost executor costs one round at most."""
    edges = written(_unique(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))),
                    "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = written(both.groupBy("u").agg(F.min("v").alias("low")).select(
            F.col("u").alias("at"), F.least("u", "low").alias("low")), "least-neighbours")
        larger = (both.where(F.col("v") > F.col("u")).join(least, F.col("u") == F.col("at"))
                  .select(F.col("v").alias("u"), F.col("low").alias("v")))
        larger = written(_unique(larger), "links")
        low = written(larger.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("at"), "low"),
                      "least-neighbours")
        smaller = (larger.join(low, F.col("u") == F.col("at")).select(F.col("v").alias("u"), F.col("low").alias("v"))
                   .unionByName(low.select(F.col("at").alias("u"), F.col("low").alias("v"))))
        edges = written(_unique(smaller), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _unique(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
