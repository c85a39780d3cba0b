"""Distributed numbering and tiling equal the single-window built-ins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar.operators.ranking import with_position, with_tile


@pytest.mark.parametrize("n", [1, 3, 5, 7, 14, 103])
@pytest.mark.parametrize("parts", [1, 4, 8])
def test_tiles_equal_ntile(spark, n, parts):
    df = spark.range(n).select((F.col("id") * 7919 % 101).alias("v"), F.col("id").alias("k"))
    order = [F.asc("v"), F.asc("k")]
    mine = with_tile(df, order, 5, "t", num_partitions=parts).select("k", "t")
    builtin = df.select("k", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    assert sorted(mine.collect()) == sorted(builtin.collect())


def test_positions_are_gapless_with_ties(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("v"))
    out = with_position(df, [F.asc("v")], "pos", total="n", num_partitions=7)
    got = out.collect()
    assert sorted(r.pos for r in got) == list(range(1, 1001))
    assert {r.n for r in got} == {1000}
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.v for r in by_pos] == sorted(r.v for r in got)


def test_positions_of_empty_frame(spark):
    df = spark.range(0).select(F.col("id").alias("v"))
    assert with_position(df, [F.asc("v")], "pos").count() == 0


def test_only_partition_sizes_meet_in_one_task(spark):
    df = spark.range(100).select(F.col("id").alias("v"))
    out = with_tile(df, [F.asc("v")], 5, "t")
    out.collect()
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert singles, "the offsets window should gather one row per partition"
    for i in singles:
        assert "__rank_size" in lines[i + 1], lines[i + 1]


@pytest.mark.parametrize("n", [1, 4, 7, 103])
def test_stacked_tiles_equal_ntile(spark, n):
    from retailstar.operators.ranking import with_tiles

    base = spark.range(n).select(
        F.when(F.col("id") == 2, None).otherwise(F.col("id")).alias("key"),
        (F.col("id") * 37 % 11).alias("a"),
        (F.col("id") % 3).alias("b"),
    )
    out = with_tiles(base, {"ta": (F.col("a"), True), "tb": (F.col("b"), False)}, "key", 5, 4)
    tie = F.asc_nulls_last("key")
    want = base.select(
        "key",
        F.ntile(5).over(Window.orderBy(F.desc("a"), tie)).alias("ta"),
        F.ntile(5).over(Window.orderBy(F.asc("b"), tie)).alias("tb"),
    )
    key = lambda r: (r.key is None, r.key or 0)
    assert sorted(out.select("key", "ta", "tb").collect(), key=key) == sorted(want.collect(), key=key)
