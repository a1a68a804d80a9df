"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upshot.session import materialize


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _distinct_links(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _distinct_links(moved.unionByName(low.select("a", F.col("low").alias("b"))))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node but the roots.

    ``links`` has two orderable columns ``a`` and ``b``; repeated and self links are allowed.
    Each pass is checkpointed and shuffles links only, so no component meets in one task; the
    passes end once a pass changes nothing, after about as many as the logarithm of the
    longest path.
    """
    links, seen = materialize(_distinct_links(links)), None
    while True:
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, seen = materialize(_small_star(_large_star(links))), state
