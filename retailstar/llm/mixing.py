"""Mixing document sources to target weights.

Every source's documents are dealt into blocks by a hash.  A source's target
decides how often all its blocks are drawn and which further ones are drawn
once more; the last words of the target, fewer than any other block has, are
filled from single documents of further blocks.  All drawn blocks then go down a splitting tree: each node
sends a random half of its blocks to either side, so the sources' counts
split by the multivariate hypergeometric distribution while their totals
stay exact, until every leaf holds the blocks of one output shard.  Within a
shard the documents are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.scratch import saved

#: Blocks of each source, at least, and the words of all documents for which
#: there is one more.
BLOCKS, BLOCK_WORDS = 256, 1 << 21
#: Documents from which a source's last words are chosen, at least; more if
#: those can't fill the gap.
LAST_DOCUMENTS = 128
#: How often a document may be drawn.
MAX_COPIES = 3
#: Output shards, at least, and the words of one, about.
SHARDS, SHARD_WORDS = 32, 1 << 24
_FILLS = 5
_KEY, _BUCKET = "_mix_key", "_mix_block"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, n) with each source's ``target``.

    The sources in code-point order, NULL last, take the ``weights`` in turn
    and share the sum of all sizes by them.  No target exceeds ``most``
    times its source's size; what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("w", F.array(*[F.lit(float(w)) for w in weights])[turn])
    # Once the sources that reach their limit are set, the others share the
    # rest by weight.  They reach it in the order of limit over weight.
    limit = F.col("source_size") * float(most)
    first = Window.orderBy(limit / F.col("w"), F.col("source").isNull(), "source")
    before, onward = first.rowsBetween(Window.unboundedPreceding, -1), first.rowsBetween(0, Window.unboundedFollowing)
    everything = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("w").over(onward)).withColumn("limit", limit)
    open_ = level.withColumn("common", F.max(F.when(F.col("level") * F.col("w") <= F.col("limit"), F.col("level"))).over(everything))
    share = F.coalesce(F.col("common") * F.col("w"), F.col("limit"))
    return open_.withColumn("target", F.least("limit", share)).drop("w", "level", "limit", "common")


def shards_for(words: int) -> int:
    """Output shards of a mix of ``words``: a power of two in proportion."""
    return max(SHARDS, 1 << max(0, (words - 1) // SHARD_WORDS).bit_length())


def _drawn_blocks(sized: DataFrame, seed: int) -> DataFrame:
    """Per (source, block): how often it is drawn whole, ``times``, and
    whether it is one of those that give single documents, ``last``, with the
    source's remaining words, ``gap``."""
    blocks = saved(sized.groupBy("source", _BUCKET).agg(F.sum("size").alias("words")), "blocks")
    sources = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    every = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("every", every.cast("int")).withColumnRenamed("source", "_s")
    sources = sources.withColumn("rest", F.col("target") - F.col("every") * F.col("source_size"))

    # In random order, every block is drawn that fits what is left, so that
    # the gap ends up smaller than each block not drawn.
    lot = F.xxhash64(F.lit(seed), _BUCKET)
    order = F.sort_array(F.collect_list(F.struct(lot.alias("lot"), F.col(_BUCKET).alias("block"), "words")))
    filled = F.aggregate(
        "order",
        F.struct(F.col("rest").alias("gap"), F.array().cast("array<int>").alias("whole")),
        lambda a, b: F.when(
            (F.col("rest") > 0) & (b["words"] <= a["gap"]),
            F.struct((a["gap"] - b["words"]).alias("gap"), F.concat(a["whole"], F.array(b["block"])).alias("whole")),
        ).otherwise(a),
    )
    sources = blocks.groupBy("source").agg(order.alias("order")).join(sources, F.col("source").eqNullSafe(F.col("_s")))
    sources = sources.select(F.col("source").alias("_s"), "source_size", "target", "every", filled.alias("filled"))
    sources = saved(sources.select("_s", "source_size", "target", "every", "filled.*"), "filled-sources")

    same = F.col("source").eqNullSafe(F.col("_s"))
    whole = F.array_contains("whole", F.col(_BUCKET))
    fits = F.col("size") <= F.col("gap")
    usable = sized.join(sources, same).where(~whole & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
    usable = usable.groupBy(F.col("source").alias("_u"), F.col(_BUCKET).alias("_b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(fits, F.col("size")).otherwise(0)).alias("fitting")
    )
    earlier = Window.partitionBy("source").orderBy(lot, _BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    n, fitting = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "fitting"))
    needed = (n < LAST_DOCUMENTS) | ((F.col("fitting") > 0) & (fitting < F.col("gap")))
    return (
        blocks.join(sources, same)
        .join(usable, F.col("source").eqNullSafe(F.col("_u")) & (F.col(_BUCKET) == F.col("_b")), "left")
        .withColumn("last", F.col("n").isNotNull() & (F.col("gap") >= 1) & needed)
        .withColumn("times", F.col("every") + whole.cast("int"))
        .select("source", _BUCKET, "source_size", "target", "times", "last", "gap")
    )


def _last_documents(sized: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per source ``cuts``: a document of its last blocks is drawn if for one
    of them it has from ``least`` to ``room`` words and a key of at most ``key``.

    In the order of their keys, documents are drawn while they fit; then
    those that fit what is left, and so on.
    """
    chosen = blocks.where("last").select(F.col("source").alias("_s"), F.col(_BUCKET).alias("_b"), F.col("gap").alias("room"))
    rows = sized.where("size > 0").join(chosen, F.col("source").eqNullSafe(F.col("_s")) & (F.col(_BUCKET) == F.col("_b")))
    rows = rows.where("size < 2 * room")
    rows = rows.select("source", "size", _KEY, "room").withColumn("drawn", F.lit(False))
    source = Window.partitionBy("source")
    by_key = source.orderBy(_KEY)
    cuts = []
    for i in range(_FILLS):
        fits = ~F.col("drawn") & (F.col("size") <= F.col("room"))
        rows = rows.withColumn("fits", fits).withColumn("upto", F.sum(F.when(F.col("fits"), F.col("size"))).over(by_key))
        new = F.col("fits") & (F.col("upto") <= F.col("room"))
        rows = rows.withColumn("new", new).withColumn(f"key{i}", F.max(F.when(F.col("new"), F.col(_KEY))).over(source))
        rows = rows.withColumn(f"room{i}", F.col("room")).withColumn("drawn", F.col("drawn") | F.col("new"))
        rows = rows.withColumn("room", F.col("room") - F.coalesce(F.sum(F.when(F.col("new"), F.col("size"))).over(source), F.lit(0)))
        cuts.append(F.struct(F.lit(1).cast("bigint").alias("least"), F.max(f"room{i}").alias("room"), F.max(f"key{i}").alias("key")))
    # One more may exceed what is left if the total comes nearer to the target.
    off = F.abs(F.col("size") - F.col("room"))
    nearest = F.min(F.when(~F.col("drawn") & (off < F.col("room")), F.struct(off.alias("off"), "size", _KEY)))
    cuts.append(
        F.struct(
            nearest["size"].alias("least"), nearest["size"].cast("double").alias("room"), nearest[_KEY].alias("key")
        )
    )
    return rows.groupBy("source").agg(F.array(*cuts).alias("cuts"))


def _split(units: DataFrame, levels: int, seed: int) -> DataFrame:
    """``units`` with the output ``shard`` that the splitting tree gives each.

    At every node a random half of the units goes left: a draw without
    replacement, whose counts by source are multivariate hypergeometric.
    """
    out = units.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        mixed = node.orderBy(F.xxhash64(F.lit(seed + level), "source", _BUCKET, "copy"), "source", _BUCKET, "copy")
        right = (F.row_number().over(mixed) > F.count(F.lit(1)).over(node) / 2).cast("int")
        out = out.withColumn("right", right).withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
        if level % 6 == 5:  # keeps the plan of a deep tree short
            out = saved(out, "split-blocks")
    return out


def _draws(docs: DataFrame, shards: int | None, seed: int) -> tuple[DataFrame, int]:
    """:func:`with_draws` and the number of output shards."""
    new = ("size", "source_size", "target", "shards")
    kept = [c for c in docs.columns if c not in new]
    ident = [c for c in ("doc_id", "text") if c in docs.columns]
    keyed = docs.select(*kept, F.xxhash64(F.lit(seed), *ident).alias(_KEY))
    keyed = keyed.withColumn("size", word_count(F.col("text")))
    sized = saved(keyed.select("source", "size", _KEY), "sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    levels = ((shards or shards_for(words)) - 1).bit_length()
    bucket = F.pmod(_KEY, F.lit(BLOCKS + words // BLOCK_WORDS)).cast("int")
    keyed, sized = keyed.withColumn(_BUCKET, bucket), sized.withColumn(_BUCKET, bucket)
    blocks = saved(_drawn_blocks(sized, seed), "drawn-blocks")

    # The single documents of a last block go down the tree as one unit.
    draws = F.col("times") + F.col("last").cast("int")
    units = blocks.where(draws > 0).select("source", _BUCKET, F.explode(F.sequence(F.lit(1), draws)).alias("copy"))
    sent = _split(units, levels, seed).groupBy("source", _BUCKET).agg(
        F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("sent")
    )
    same = F.col("source").eqNullSafe(F.col("_s"))
    plan = blocks.join(sent.withColumnsRenamed({"source": "_s", _BUCKET: "_b"}), same & (F.col(_BUCKET) == F.col("_b")), "left")
    cuts = _last_documents(sized, blocks).withColumnRenamed("source", "_s")
    plan = plan.drop("_s", "_b").join(cuts, same, "left").drop("_s")
    plan = saved(plan.select(F.struct("*").alias("_plan")), "mixing-plan")

    p = F.col("_plan")
    fits = F.exists(p["cuts"], lambda c: F.col("size").between(c["least"], c["room"]) & (F.col(_KEY) <= c["key"]))
    single = p["last"] & F.coalesce(fits, F.lit(False))
    times = p["times"] + F.coalesce(single, F.lit(False)).cast("int")
    shards = F.coalesce(F.slice(F.transform(p["sent"], lambda x: x["shard"]), F.lit(1), times), F.array().cast("array<int>"))
    drawn = keyed.join(plan, F.col("source").eqNullSafe(p["source"]) & (F.col(_BUCKET) == p[_BUCKET])).select(
        *kept, "size", p["source_size"].alias("source_size"), p["target"].alias("target"), shards.alias("shards")
    )
    return drawn, 2**levels


def with_draws(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (``source``, ``text`` and any more columns) with ``size`` in
    words, the source's ``source_size`` and ``target``, and ``shards``: the
    output shard of each time the document is drawn, at most three.  There
    are ``shards`` of them, a power of two that grows with the words unless
    it is given.

    A NULL or empty text has size 0 and draws nothing away from the target.
    NULL is a source of its own.  Repeated rows are drawn alike.  The same
    rows and ``seed`` give the same draws.  An empty table gives an empty
    result.  New columns replace those of the same name.
    """
    return _draws(docs, shards, seed)[0]


def mixed(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time that a
    document is drawn, every output shard shuffled in a partition of its own."""
    drawn, n = _draws(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), shards, seed)
    copies = drawn.select("_row", F.explode("shards").alias("_shard"))
    lot = F.xxhash64(F.lit(seed), "_shard", "_row.doc_id")
    return copies.repartitionById(n, "_shard").sortWithinPartitions(lot).select("_row.*")
