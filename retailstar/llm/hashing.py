"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a sample turns every vector into a 64-bit code whose
bits lose as little as possible.  The code's eight bytes are indexed one by
one.  A code within 8(s + 1) - 1 bits of a query's is within s bits of it in
some byte (pigeonhole), so looking up all bytes that differ in at most s
bits retrieves every such code.  What is retrieved and near enough by its
code is ranked by the cosine of the vectors themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.blocks import Search, best_matches, comparable, top

#: Vectors that the rotation is learned on, at most.
SAMPLE = 20_000
#: Bits by which a looked-up byte may differ: every code within 23 is found.
BYTE_RADIUS = 2
#: Retrieved codes that differ in more bits are not ranked.
CODE_RADIUS = 32
_ONES = np.array([b.bit_count() for b in range(256)])


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """The projection to 64 dimensions whose signs are nearest to the
    projected vectors (iterative quantisation)."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(max(sample.shape[1], 64),) * 2))[0]
    rotation = rotation[: sample.shape[1], :64]
    for _ in range(rounds if len(sample) else 0):
        u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ rotation), full_matrices=False)
        rotation = u @ v
    return rotation


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of eight bytes for each vector."""
    return np.packbits(vectors @ rotation > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # neither over- nor underflow in the squares
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def multi_index_search(rotation: np.ndarray, k: int) -> Search:
    """A search of blocks through the byte index of their codes."""
    probes = np.flatnonzero(_ONES <= BYTE_RADIUS)

    def search(ids, rows, query_ids, queries):
        rows, queries = _unit(rows), _unit(queries)
        code, wanted = codes(rows, rotation), codes(queries, rotation)
        whole, wanted_whole = code.view(np.uint64)[:, 0], wanted.view(np.uint64)[:, 0]
        order = np.argsort(code, axis=0, kind="stable")
        starts = [np.searchsorted(code[order[:, j], j], np.arange(257)) for j in range(8)]
        of, at, score = [], [], []
        for i, query in enumerate(queries):
            hit = np.zeros(len(rows), bool)
            for j in range(8):
                for byte in wanted[i, j] ^ probes:
                    hit[order[starts[j][byte] : starts[j][byte + 1], j]] = True
            near = np.flatnonzero(hit)
            near = near[np.bitwise_count(whole[near] ^ wanted_whole[i]) <= CODE_RADIUS]
            near = near[ids[near] != query_ids[i]]
            if len(near) < k:  # too few codes are near: rank the whole block
                near = np.flatnonzero(ids != query_ids[i])
            cosine = np.einsum("ij,j->i", rows[near], query)
            best = top(cosine, k)
            of.append(np.full(len(best), i))
            at.append(near[best])
            score.append(cosine[best])
        return np.concatenate(of), np.concatenate(at), np.concatenate(score)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k``
    nearest vectors found for each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are NULL,
    zero, of another length than most, or hold NULL or non-finite components
    take no part.  With at most ``k`` candidates all are returned.
    """
    usable = comparable(vectors).where(F.exists("embedding", lambda x: x != 0))
    lot = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    sample = _unit(np.array([r[0] for r in lot])) if lot else np.zeros((0, 64))
    return best_matches(usable, is_query, k, multi_index_search(learn_rotation(sample), k), "double")
