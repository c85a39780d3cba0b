"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within r bits of each other agree on at least two of r + 2
blocks of their bits.  Every pair of blocks therefore deals the distinct
fingerprints into shards such that any two close ones meet in some shard.
Each shard is searched through its BK-tree, whose children are keyed by
their distance to the parent: a search follows only the edges that can lead
within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.components import components
from retailstar.llm.scratch import saved

SEED = 42
#: Fingerprints above which a shard is dealt out again by its remaining bits.
LARGE_SHARD = 512


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included.

    Words are split at ASCII white space after A-Z are lower-cased; a text
    with fewer words gives one hash of them all, one without words none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    line = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(line, SEED)] if parts else [], np.uint64)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.r_[0, ends[:-1]].tolist()
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, (ends[words - 1 :] - 1).tolist(), strict=False)
    return np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, len(parts) - words + 1)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash as a signed integer: a bit is set if it is set in
    over half the shingle hashes.  A text without words gives zero."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _fingerprints(words: int):
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of


class BKTree:
    """A Burkhard-Keller tree over the Hamming distance of integers."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of all values at most ``radius`` bits from ``value``."""
        found, todo = [], [0] if self.values else []
        while todo:
            node = todo.pop()
            d = (self.values[node] ^ value).bit_count()
            if d <= radius:
                found.append(node)
            children = self.children[node]
            if len(children) <= 2 * radius + 1:
                todo += [c for k, c in children.items() if d - radius <= k <= d + radius]
            else:
                todo += [children[k] for k in range(max(1, d - radius), d + radius + 1) if k in children]
        return found

    def add(self, value: int) -> None:
        """Append ``value``, which must not be in the tree yet."""
        new, node = len(self.values), 0
        while new:
            d = (self.values[node] ^ value).bit_count()
            if d not in self.children[node]:
                self.children[node][d] = new
                break
            node = self.children[node][d]
        self.values.append(value)
        self.children.append({})


def shard_links(fingerprints: list[int], ids: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (id, smaller id) that connect the shard's close fingerprints:
    one for each member but the smallest of a connected group."""
    tree, root = BKTree(), list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, value in enumerate(fingerprints):
        for near in tree.within(value, radius):
            a, b = top(i), top(near)
            if a != b:
                low, high = (a, b) if ids[a] < ids[b] else (b, a)
                root[high] = low
        tree.add(value)
    return [(ids[i], ids[top(i)]) for i in range(len(ids)) if top(i) != i]


def _shard_keys(value: Column, radius: int, interleaved: bool = False) -> Column:
    """One key (pair number, bits) for each pair of the ``radius + 2`` blocks
    that the 64 bits are cut into, side by side or interleaved."""
    n = radius + 2
    blocks = [sum(1 << b for b in range(64) if (b % n if interleaved else b * n // 64) == i) for i in range(n)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return F.array(
        *[
            F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits"))
            for i, m in enumerate(masks)
        ]
    )


def _links(members: DataFrame, keys: list[str], radius: int) -> DataFrame:
    """The links within each group of rows (``fp``, ``rep``) that share ``keys``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None  # the last shard may go on in the next batch
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            key = rows[keys].to_numpy()
            starts = np.r_[0, np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1] if len(rows) else np.array([0])
            kept = rows.iloc[starts[-1] :]
            yield found(rows.iloc[: starts[-1]], starts)
        if kept is not None and len(kept):
            yield found(kept, np.array([0, len(kept)]))

    def found(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        fps = (rows["fp"].to_numpy().astype(np.int64).view(np.uint64)).tolist()
        ids = rows["rep"].tolist()
        out = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a > 1:
                out += shard_links(fps[a:b], ids[a:b], radius)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    dealt = members.select(*keys, "fp", "rep").repartition(*keys).sortWithinPartitions(*keys, "rep")
    return dealt.mapInPandas(search, "a bigint, b bigint")


def close_fingerprints(distinct: DataFrame, radius: int, large: int = LARGE_SHARD) -> DataFrame:
    """Links (``a``, ``b``) between the ids ``rep`` of distinct fingerprints
    ``fp`` that connect all those at most ``radius`` bits apart.

    A shard of more than ``large`` fingerprints is dealt out again by pairs
    of interleaved blocks.  Its members then agree on so many bits that what
    one task must hold is bounded by the few free ones, not by the corpus.
    """
    dealt = distinct.select("fp", "rep", F.explode(_shard_keys(F.col("fp"), radius)).alias("s"))
    dealt = dealt.select(F.col("s.pair").alias("pair"), F.col("s.bits").alias("bits"), "fp", "rep")
    sizes = dealt.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    whole = F.array(F.struct(F.lit(-1).alias("pair"), F.lit(0).cast("bigint").alias("bits")))
    finer = F.when(F.col("size") <= large, whole).otherwise(_shard_keys(F.col("fp"), radius, interleaved=True))
    shards = dealt.join(sizes, ["pair", "bits"]).select("pair", "bits", "fp", "rep", F.explode(finer).alias("s"))
    shards = shards.select("pair", "bits", F.col("s.pair").alias("pair2"), F.col("s.bits").alias("bits2"), "fp", "rep")
    return _links(shards, ["pair", "bits", "pair2", "bits2"], radius)


def with_components(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``radius`` bits apart, the row's own included.  A NULL, empty or wordless
    text has fingerprint zero and links like any other.  Rows without an id
    link like the others; their component is NULL if it has no id at all.
    Repeated rows come out as often as they went in.
    """
    prints = saved(docs.select("doc_id", _fingerprints(words)("text").alias("fp")), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    # Fingerprints are linked as such, so that those without an id connect too.
    joined = components(close_fingerprints(distinct.select("fp", F.col("fp").alias("rep")), radius))
    linked = distinct.join(joined, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = linked.join(smallest, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row
    with the smallest id stays, and of rows repeated under that id one.

    Rows without an id can't be told apart and stay.
    """
    found = with_components(docs.select("doc_id", "text"), words, radius)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    nth = next(name for i in count() if (name := f"nth{i}") not in docs.columns)
    # Rows without an id are spread by their text, not gathered in one task.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    alike = Window.partitionBy("doc_id", spread).orderBy("doc_id")
    return kept.withColumn(nth, F.row_number().over(alike)).where(f"{nth} = 1 OR doc_id IS NULL").drop(nth)
