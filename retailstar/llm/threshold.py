"""Exact top-k inner products by Fagin's threshold algorithm.

Each dimension keeps its vectors sorted by their value there.  A query reads
all lists from its favourable ends, some entries at a time, and scores every
vector it meets for the first time.  A vector not met yet can't score more
than the values at the reading positions allow together; once that bound is
below the k-th best score, the answer is complete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.blocks import Search, best_matches, comparable, top


def _exact_type(*arrays: np.ndarray) -> type:
    """The fastest type in which all inner products are exact."""
    largest = max(float(np.abs(a).max()) for a in arrays) ** 2 * arrays[0].shape[1]
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def threshold_search(k: int) -> Search:
    """A search of blocks by the threshold algorithm; rows are integers."""

    def search(ids, rows, query_ids, queries):
        exact = _exact_type(rows, queries)
        rows, queries = rows.astype(exact), queries.astype(exact)
        n = len(rows)
        lists = np.argsort(rows, axis=0, kind="stable")
        values = np.take_along_axis(rows, lists, axis=0)
        dims = np.arange(rows.shape[1])
        of, at, score = [], [], []
        for i, query in enumerate(queries):
            up, down = dims[query > 0], dims[query < 0]
            met = ids == query_ids[i]
            best, best_score = np.zeros(0, np.int64), np.zeros(0, exact)
            depth, step = 0, max(16, n // 64)
            while not met.all():
                end = min(n, depth + step)
                new = np.zeros(n, bool)
                new[lists[n - end : n - depth, up]] = True
                new[lists[depth:end, down]] = True
                if end == n:  # also those that a zero query never meets
                    new[:] = True
                new = np.flatnonzero(new & ~met)
                met[new] = True
                scores = (rows @ query)[new] if 4 * len(new) > n else rows[new] @ query
                best, best_score = np.concatenate([best, new]), np.concatenate([best_score, scores])
                order = np.argsort(best)
                kept = order[top(best_score[order], k)]
                best, best_score = best[kept], best_score[kept]
                if end < n:
                    bound = values[n - 1 - end, up] @ query[up] + values[end, down] @ query[down]
                    if len(best) == k and bound < best_score.min():
                        break
                depth, step = end, 2 * step
            of.append(np.full(len(best), i))
            at.append(best)
            score.append(best_score.astype(np.int64))
        return np.concatenate(of), np.concatenate(at), np.concatenate(score)

    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest
    inner products of each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components x count as
    floor(``scale`` * x).  Vectors that are NULL, of another length than
    most, or hold NULL or non-finite components take no part.  With at most
    ``k`` candidates all are returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = comparable(vectors).withColumn("embedding", whole)
    return best_matches(usable, is_query, k, threshold_search(k), "bigint")
