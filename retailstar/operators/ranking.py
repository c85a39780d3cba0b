"""Global row numbers and tiles without a single-partition window.

Spark's ``row_number``/``ntile`` over an unpartitioned window move every
row into one task.  Here the rows are range-partitioned on the full sort
key and sorted within each partition; each row takes its position inside
its partition, and each partition's offset is the number of rows in the
partitions before it.  Only one small row per partition is shuffled to
compute the offsets.

The range bounds are sampled, so the partitioned rows are checkpointed to
the session's shared checkpoint folder before positions are counted: the
sizes and the positions then come from the same frozen data, and the
checkpoint also cuts the lineage so a lost executor does not force a
resort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import checkpoint_dir, partitions_for

_POS = "__rank_pos"
_PART = "__rank_part"
_SIZE = "__rank_size"
_OFFSET = "__rank_offset"
_TOTAL = "__rank_total"

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "row_id",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` = 1, 2, ..., n in the order given by ``order``.

    Rows that tie on the whole ordering get consecutive positions in an
    arbitrary order.  When ``total`` is given, the row count n is added as
    that column.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = num_partitions or partitions_for(df)
    tagged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_POS), _PARTITION_SHIFT)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        tagged.groupBy(part.alias(_PART))
        .agg(F.count(F.lit(1)).alias(_SIZE))
        .select(
            _PART,
            F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET),
            F.sum(_SIZE).over(everything).alias(_TOTAL),
        )
    )
    # One row per partition: the broadcast is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), part == F.col(_PART))
    local = F.col(_POS) - F.shiftleft(F.col(_PART), _PARTITION_SHIFT)
    out = out.withColumn(position, (F.col(_OFFSET) + local + 1).cast("bigint"))
    if total:
        out = out.withColumn(total, F.col(_TOTAL).cast("bigint"))
    return out.drop(_POS, _PART, _OFFSET, _TOTAL)


def _div(a: Column, b: Column) -> Column:
    return ((a - a % b) / b).cast("bigint")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based position among ``total`` rows.

    Tile sizes differ by at most one and the larger tiles come first, as
    SQL's ``NTILE`` assigns them.
    """
    k = F.lit(tiles).cast("bigint")
    q = _div(total, k)
    r = total % k
    big = r * (q + 1)
    safe_q = F.greatest(q, F.lit(1).cast("bigint"))
    first = _div(position - 1, q + 1) + 1
    rest = r + _div(position - 1 - big, safe_q) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def with_tile(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``, the ``NTILE(tiles)`` of each row over the whole frame."""
    pos, tot = f"__{name}_pos", f"__{name}_total"
    ranked = with_position(df, order, pos, tot, num_partitions)
    return ranked.withColumn(name, tile_of(F.col(pos), F.col(tot), tiles)).drop(pos, tot)


def with_tiles(
    df: DataFrame,
    orderings: dict[str, tuple[Column, bool]],
    key: str,
    tiles: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Several ``NTILE(tiles)`` columns in one distributed sort.

    ``orderings`` maps each new column to (bigint sort value, descending).
    Ties are broken by ``key`` ascending with NULL last; ``key`` must be
    unique per row.  Each row is stacked once per ordering with the
    ordering's index as the leading sort key, so one range sort numbers
    all orderings at once: within ordering i, the position is the global
    position minus i x n.  The copies are then gathered back to one row
    per ``key``, so the input is computed once.  NULL sort values sort last
    in either direction.
    """
    names = list(orderings)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("o"),
                    value.isNull().alias("vn"),
                    (-value if desc else value).cast("bigint").alias("v"),
                    F.col(key).isNull().alias("kn"),
                    F.col(key).alias("k"),
                )
                for i, (value, desc) in ((i, orderings[n]) for i, n in enumerate(names))
            ]
        )
    )
    cols = df.columns
    rows = df.select(*cols, stacked.alias("__s"))
    order = [F.col(f"__s.{f}") for f in ("o", "vn", "v", "kn", "k")]
    ranked = with_position(rows, order, "__p", total="__t", num_partitions=num_partitions)
    n = (F.col("__t") / len(names)).cast("bigint")
    local = F.col("__p") - F.col("__s.o").cast("bigint") * n
    tiled = ranked.withColumns({"__o": F.col("__s.o"), "__tile": tile_of(local, n, tiles)})
    # The stacked copies of a row agree on every column, so any of them
    # restores it; only the tiles differ.
    restored = tiled.groupBy(key).agg(
        *[F.any_value(c).alias(c) for c in cols if c != key],
        *[F.max(F.when(F.col("__o") == i, F.col("__tile"))).alias(name) for i, name in enumerate(names)],
    )
    return restored.select(*cols, *names)
