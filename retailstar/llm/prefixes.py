"""The trie of conversation prefixes.

Conversations that begin with the same turns share the nodes of a trie, and
what they share need be stored or computed only once.  A node is known by a
128-bit digest of its turns.  Conversations are cut into pieces of bounded
length, whatever their own, and every task builds a flat table of the nodes in
some pieces: a minimal perfect hash gives each distinct digest a slot, checked
against the digest itself; counts are scattered into arrays at the slots where
pieces end and are carried from level to level along an array of parent slots.
The tables of all tasks are then summed by digest, so a node that very many
conversations share costs one row for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.scratch import saved
from retailstar.operators.ranking import with_position

#: Turns of a piece, and of the pieces in one node table, at most.
PIECE, TABLE = 256, 1 << 20
_NO_CONVERSATION = np.iinfo(np.int64).max


def with_turn_numbers(turns: DataFrame, name: str = "nth") -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with each one's
    number within its conversation, from 1.

    Turns come in the order of ``turn``, NULL first; those that tie in the
    order of a hash of role and text.  Conversations are numbered across
    partitions, so a very long one is no single task's.
    """
    tie = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), tie.asc()]
    placed = with_position(turns.where("conv_id IS NOT NULL"), order, "_at")
    # Written first: the join with a plain table can split a long conversation.
    first = saved(placed.groupBy("conv_id").agg(F.min("_at").alias("_first")), "first-turns")
    numbered = placed.join(first, "conv_id").withColumn(name, F.col("_at") - F.col("_first") + 1)
    return numbered.select(*[c for c in turns.columns if c != name], name)


def assign_slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for every row of ``digests`` (n x 2), the same for equal ones,
    and how many there are; the slots leave no gaps.

    Rows are hashed to twice as many places.  A place whose rows all have one
    digest becomes a slot; the others are hashed again.
    """
    slots, used, left, seed = np.empty(len(digests), np.int64), 0, np.arange(len(digests)), 1
    words = digests.view(np.uint64)
    while len(left):
        mixed = (words[left, 0] * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)) ^ (words[left, 1] + np.uint64(seed))
        places = ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(2 * len(left) + 1)).astype(np.int64)
        owner = np.empty(2 * len(left) + 1, np.int64)
        owner[places] = left
        same = (digests[left] == digests[owner[places]]).all(axis=1)
        taken = np.zeros(len(owner), bool)
        taken[places] = True
        taken[places[~same]] = False
        settled = taken[places]
        slots[left[settled]] = used + (np.cumsum(taken) - 1)[places[settled]]
        used, left, seed = used + int(taken.sum()), left[~settled], seed + 1
    return slots, used


class NodeTable:
    """The distinct nodes of some pieces, one slot each.

    A piece is a run of nodes, each the parent of the next.  ``lengths`` has
    the nodes of each piece and ``digests`` one row for every node.
    """

    def __init__(self, digests: np.ndarray, lengths: np.ndarray) -> None:
        self.ends = np.cumsum(lengths) - 1
        self.starts = self.ends - lengths + 1
        self.slots, self.size = assign_slots(digests)
        #: For each slot a row that has its digest.
        self.rows = np.empty(self.size, np.int64)
        self.rows[self.slots] = np.arange(len(digests))
        level = np.arange(len(digests)) - np.repeat(self.starts, lengths)
        parents = np.r_[-1, self.slots[:-1]]
        parents[self.starts] = -1
        self.parents, levels = parents[self.rows], level[self.rows]
        order = np.argsort(levels, kind="stable")
        cuts = np.searchsorted(levels[order], np.arange(1, levels.max(initial=0) + 2))
        #: The slots of each level but the first, the deepest first.
        self.levels = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)][::-1]

    def gathered(self, rows: np.ndarray, values: np.ndarray, ufunc: np.ufunc = np.add, start: int = 0) -> np.ndarray:
        """``values`` scattered to the slots of ``rows`` and carried up to all
        nodes above them."""
        out = np.full(self.size, start, np.int64)
        ufunc.at(out, self.slots[rows], values)
        for slots in self.levels:
            ufunc.at(out, self.parents[slots], out[slots])
        return out


def _pieces(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per (``conv_id``, ``piece``): hashes and characters of its
    turns, what the digests of the turns before it come to (``b1``, ``b2``),
    and whether it is the conversation's last."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)]
    slim = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = with_turn_numbers(slim, "depth").select("conv_id", "depth", *hashes, F.length("text").cast("bigint").alias("chars"))
    zero = F.lit(0).cast("bigint")
    root = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    rows = rows.union(root.select("conv_id", zero, zero, zero, zero))
    rows = rows.withColumn("piece", F.floor(F.col("depth") / PIECE))
    # A turn counts with its place, so that the order of turns matters.
    rows = rows.withColumns({h: F.xxhash64(h, "depth") for h in ("h1", "h2")})
    nodes = F.sort_array(F.collect_list(F.struct("depth", "h1", "h2", "chars")))
    pieces = (
        rows.repartition("conv_id", "piece")
        .groupBy("conv_id", "piece")
        .agg(nodes.alias("nodes"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    )
    in_order = Window.partitionBy("conv_id").orderBy("piece")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(
        "conv_id",
        "piece",
        *[F.col(f"nodes.{c}").alias(c) for c in ("h1", "h2", "chars")],
        *[F.coalesce(F.bit_xor(f"x{i}").over(before), zero).alias(f"b{i}") for i in (1, 2)],
        "x1",
        "x2",
        F.lead("piece").over(in_order).isNull().alias("last"),
    )


def _per_table(pieces: DataFrame, schema: str, values: Callable[[NodeTable, np.ndarray, pa.RecordBatch], dict]) -> DataFrame:
    """Node tables of ``pieces``, a bounded number at a time, and for each
    slot its digest ``d1``, ``d2`` and the columns that ``values`` gives."""

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TABLE // PIECE):
                part = batch.slice(start, TABLE // PIECE)
                lengths = part.column("h1").value_lengths().to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                digests = np.empty((ends[-1], 2), np.int64)
                for i in (0, 1):
                    upto = np.bitwise_xor.accumulate(part.column(f"h{i + 1}").flatten().to_numpy())
                    skipped = np.r_[0, upto[ends[:-1] - 1]] ^ part.column(f"b{i + 1}").to_numpy()
                    digests[:, i] = upto ^ np.repeat(skipped, lengths)
                table = NodeTable(digests, lengths)
                own = digests[table.rows]
                yield pa.RecordBatch.from_pydict({"d1": own[:, 0], "d2": own[:, 1]} | values(table, digests, part))

    return pieces.mapInArrow(tables, f"d1 bigint, d2 bigint, {schema}")


def _counted(table: NodeTable, digests: np.ndarray, part: pa.RecordBatch) -> dict:
    """What a table knows of its nodes by the conversations that pass them."""
    lengths = table.ends - table.starts + 1
    above = np.r_[np.zeros((1, 2), np.int64), digests[:-1]]
    above[table.starts] = np.c_[part.column("b1").to_numpy(), part.column("b2").to_numpy()]
    depth = np.arange(len(digests)) - np.repeat(table.starts, lengths)
    depth += np.repeat(part.column("piece").to_numpy() * PIECE, lengths)
    last = part.column("last").to_numpy(zero_copy_only=False)
    ended = np.zeros(table.size, np.int64)
    np.add.at(ended, table.slots[table.ends[last]], 1)
    return {
        "p1": above[table.rows, 0],
        "p2": above[table.rows, 1],
        "depth": depth[table.rows],
        "chars": part.column("chars").flatten().to_numpy()[table.rows],
        "n_convs": table.gathered(table.ends, np.ones(len(lengths), np.int64)),
        "conv_id": table.gathered(table.ends, part.column("conv_id").to_numpy(), np.minimum, _NO_CONVERSATION),
        "n_ends": ended,
    }


def _summed(table: NodeTable, digests: np.ndarray, part: pa.RecordBatch) -> dict:
    """What nodes below add to each node.  A node's own share is stated once,
    with the conversation that it is named for; such nodes end its path."""
    out = {}
    for name in ("saved", "leaves"):
        own = part.column(name)
        n = own.value_lengths().to_numpy().astype(np.int64)
        rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(table.ends - n + 1, n)
        below = table.gathered(rows, own.flatten().to_numpy())
        out[name] = below + table.gathered(table.ends, part.column(f"later_{name}").to_numpy())
    return out


def _end_digests(ended: DataFrame) -> DataFrame:
    """Per node ``d1``, ``d2`` the SHA-256 of the ascending ids ``conv_id``,
    comma-joined.

    Ids are joined where a range partition holds them; the task that hashes a
    node's list reads it piece by piece, however many conversations end there.
    """
    key = ["d1", "d2"]

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch.groupby(key, sort=False)["conv_id"]
            text = ids.agg(lambda c: ",".join(map(str, c)))
            yield pd.DataFrame({"least": ids.min(), "ids": text}).reset_index()[[*key, "least", "ids"]]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            out = []
            for d1, d2, ids in zip(batch["d1"], batch["d2"], batch["ids"], strict=True):
                if (d1, d2) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (d1, d2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=[*key, "sha"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*key, "sha"])

    ranges = ended.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    lists = ranges.mapInPandas(joined, "d1 bigint, d2 bigint, least bigint, ids string")
    return lists.repartition(*key).sortWithinPartitions(*key, "least").mapInPandas(hashed, "d1 bigint, d2 bigint, sha string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns (role and text).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as in
    :func:`with_turn_numbers`; NULL roles and texts count as empty.
    ``conversations`` has the ``conv_id`` of all conversations if some have no
    turns.  Turns without a ``conv_id`` are left out and repeated rows are
    turns of their own.  An empty table gives an empty result.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in
    turns; depth 0 is the root, of which all conversations are members.
    ``parent_conv_id`` names the node above.  ``n_convs`` are its members,
    ``n_children`` the nodes right below, ``n_leaves`` the childless nodes in
    its subtree and ``saved_tokens`` the characters that sharing saves there:
    each node's last text once for all members but one.  ``ends_sha256`` is
    the hash of the ascending ids of the conversations that end at the node.
    """
    every = turns if conversations is None else conversations
    pieces = saved(_pieces(turns, every), "pieces")
    schema = "p1 bigint, p2 bigint, depth bigint, chars bigint, n_convs bigint, conv_id bigint, n_ends bigint"
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_ends")]
    same = [F.min(c).alias(c) for c in ("p1", "p2", "depth", "chars", "conv_id")]
    nodes = saved(_per_table(pieces, schema, _counted).groupBy("d1", "d2").agg(*same, *totals), "nodes")

    shares = F.struct(
        "depth",
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        (F.col("n_convs") == F.col("n_ends")).cast("bigint").alias("leaves"),
    )
    named = nodes.groupBy("conv_id", F.floor(F.col("depth") / PIECE).alias("piece")).agg(
        F.sort_array(F.collect_list(shares)).alias("own")
    )
    placed = pieces.join(named, ["conv_id", "piece"], "left")
    later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    none, zero = F.array().cast("array<bigint>"), F.lit(0).cast("bigint")

    def carried(name: str) -> list[Column]:
        own = F.coalesce(F.col(f"own.{name}"), none)
        total = F.aggregate(own, zero, lambda a, b: a + b)
        return [own.alias(name), F.coalesce(F.sum(total).over(later), zero).alias(f"later_{name}")]

    placed = placed.select("h1", "h2", "b1", "b2", *carried("saved"), *carried("leaves"))
    below = _per_table(placed, "saved bigint, leaves bigint", _summed)
    children = nodes.where("depth > 0").select(F.col("p1").alias("d1"), F.col("p2").alias("d2"), F.lit(1).alias("child"))
    ended = pieces.where("last").select(
        *[F.col(f"b{i}").bitwiseXOR(F.col(f"x{i}")).alias(f"d{i}") for i in (1, 2)], "conv_id"
    )
    facts = below.unionByName(children, allowMissingColumns=True).unionByName(_end_digests(ended), allowMissingColumns=True)
    facts = facts.groupBy("d1", "d2").agg(*[F.sum(c).alias(c) for c in ("saved", "leaves", "child")], F.max("sha").alias("sha"))

    above = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    parents = saved(nodes.join(above, ["p1", "p2"], "left"), "named-nodes")
    return parents.join(facts, ["d1", "d2"]).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("child", F.lit(0)).cast("bigint").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
