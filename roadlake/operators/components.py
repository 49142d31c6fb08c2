"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.sources.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node.

    `links` holds pairs of node ids (numbers or texts) in columns `a` and `b`, in any order and repeated at will. Returns `node`
    and `component`, one row per node that has a link to another node; self-links and NULLs add nothing, and an
    empty table gives an empty result.

    Two rewrites alternate until nothing changes: every node sends its larger neighbours to the smallest node it
    sees, then every node sends its smaller neighbours there. Each keeps components whole and brings them closer to
    stars around their smallest node; the number of rounds grows with the logarithm of the longest chain. Both
    sides of each join are stored tables, so Spark can split the partition of a node with very many links.
    """
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    seen = _state(links)
    while seen[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        least = stored(both.groupBy("node").agg(F.min("other").alias("least"))
                       .select("node", F.least("node", "least").alias("least")), "least")
        links = stored(both.where("other > node").join(least, "node")
                       .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(), "links")
        least = stored(links.groupBy("high").agg(F.min("low").alias("least")), "least")
        links = stored(links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .where("high > low").union(least).distinct(), "links")
        state = _state(links)
        if state == seen:
            break
        seen = state
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
