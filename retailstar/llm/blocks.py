"""Searches of a query set against all vectors, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time, about.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1_024

#: (candidate ids, candidate rows, query ids, query rows) to the positions of
#: the queries and candidates found and their scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared: not
    NULL, with finite components only and of the most frequent length."""
    some = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").select("vec_id", "embedding")
    size = some.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return some.where((F.size("embedding") == size) & ~bad)


def best_matches(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k``
    best candidates, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; every one but the query's
    own is a candidate.  Every block of queries meets every block of
    candidates in a task of its own, which hands on ``k`` rows a query.
    """
    # Of equal vectors only the smallest ids can be among the best, one of
    # them being the query itself.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = vectors.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    queries = vectors.where(is_query)
    n, q = vectors.count(), queries.count()
    c_blocks, q_blocks = -(-n // BLOCK_VECTORS) or 1, -(-q // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def found(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left = left.sort_values("vec_id")
        ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        of, at, score = search(ids, np.stack(left["embedding"]), query_ids, np.stack(right["embedding"]))
        return pd.DataFrame({"query_id": query_ids[of], "vec_id": ids[at], "score": score})

    pairs = (
        dealt(candidates, "c", c_blocks, "q", q_blocks)
        .groupBy("c", "q")
        .cogroup(dealt(queries, "q", q_blocks, "c", c_blocks).groupBy("c", "q"))
        .applyInPandas(found, f"query_id bigint, vec_id bigint, score {score_type}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.concatenate([above, level[: k - len(above)]])
    return np.arange(len(scores))
