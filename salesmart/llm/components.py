"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import cut


def _nearest(pairs: DataFrame, key: str) -> DataFrame:
    """Each ``key`` with the smallest node it is paired with, or itself if smaller."""
    other = "b" if key == "a" else "a"
    low = pairs.groupBy(key).agg(F.min(other).alias("_m"))
    return low.select(key, F.least(key, "_m").alias("m"))


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                    F.sum(F.xxhash64("b", "a").bitwiseAND((1 << 31) - 1))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and loops do
    not matter and links with a null end are ignored. Returns ``node`` and
    ``component`` for every node that reaches a smaller one; all other nodes are
    their own component. An empty input gives an empty result.

    Every round hangs all larger neighbours of a node on its smallest neighbour,
    then all smaller ones, until the graph is a set of stars. Rounds grow with
    the logarithm of the graph's diameter. Minima are pre-aggregated per task,
    and a node with very many links only repeats on the long side of a join with
    one row per node, which adaptive execution may split.
    """
    pairs = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct())
    seen = _fingerprint(pairs)
    while seen[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_nearest(both, "a"), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = _nearest(large, "a")
        small = (large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).distinct())
        pairs = cut(small)
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
