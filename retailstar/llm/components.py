"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is linked to,
    for every node of ``links`` (bigint columns ``a``, ``b``) that is not
    itself the smallest.

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then does the same among the smaller ones, until each
    component is a star around its smallest node; the rounds grow with the
    logarithm of the nodes.  Links stay a distributed table throughout, and
    minima are taken before the join, so a node with very many links costs
    one row a task.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.union(low).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
