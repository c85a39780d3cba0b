"""How products sell: their class by revenue and each price they have had."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.money import line_cents, money_from_cents, price_cents
from retailstar.operators.ranking import with_position
from retailstar.session import scratch_path

# Ranks summed up together before the running total goes over the blocks.
_BLOCK = 100_000


def product_abc_classes(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every product with its revenue, rank, running revenue and class.

    A product is A while the better ones bring less than 80% of all positive
    revenue, B below 95% and C from there on, or without positive revenue.
    Ranks come from a distributed sort, and running totals are formed within
    blocks of ranks, so no task sees all products.
    """
    sold = sales.groupBy("product_id").agg(F.sum(line_cents()).alias("cents"))
    every = products.select("product_id").where("product_id IS NOT NULL").distinct().join(sold, "product_id", "left")
    every = every.withColumn("cents", F.coalesce("cents", F.lit(0)))
    ranked = with_position(every, [F.desc("cents"), F.asc("product_id")], "revenue_rank")
    ranked = ranked.withColumn("block", F.floor((F.col("revenue_rank") - 1) / _BLOCK))

    blocks = ranked.groupBy("block").agg(
        F.sum("cents").alias("block_cents"), F.sum(F.greatest("cents", F.lit(0))).alias("positive")
    )
    upward = Window.orderBy("block")
    everything = upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        (F.sum("block_cents").over(upward) - F.col("block_cents")).alias("before"),
        F.sum("positive").over(everything).alias("all_positive"),
    )
    within = Window.partitionBy("block").orderBy("revenue_rank")
    total = ranked.withColumn("upto", F.sum("cents").over(within)).join(blocks, "block")
    total = total.withColumn("running", F.col("before") + F.col("upto"))
    better = (F.col("running") - F.col("cents")) * 100
    abc = (
        F.when(F.col("cents") <= 0, "C")
        .when(better < F.col("all_positive") * 80, "A")
        .when(better < F.col("all_positive") * 95, "B")
        .otherwise("C")
    )
    return total.select(
        "product_id",
        money_from_cents("cents").alias("revenue"),
        "revenue_rank",
        money_from_cents("running").alias("cumulative_revenue"),
        abc.alias("abc_class"),
    )


def product_price_periods(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Units, revenue and profit of each product under each price and cost.

    A version of a product holds from the day it was created until the day
    before the next; of several on one day the latest counts.  Sales before
    the first version belong to it.  Sales are summed by product and day
    first, then take the last version before them in one ordered pass, so
    versions and sales are never paired.
    """
    latest = F.max(F.struct("created_at", "unit_price", "unit_cost"))
    versions = (
        products.where("product_id IS NOT NULL")
        .groupBy("product_id", F.to_date("created_at").alias("day"))
        .agg(latest.alias("v"))
    )
    following = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    period = F.struct(
        F.date_sub(following, 1).alias("valid_to"),
        F.col("v.unit_price").alias("list_price"),
        F.col("v.unit_cost").alias("unit_cost"),
    )
    starts = versions.select("product_id", "day", F.col("day").alias("valid_from"), period.alias("period"))
    daily = (
        sales.where("product_id IS NOT NULL")
        .groupBy("product_id", F.col("date").alias("day"))
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum(line_cents()).alias("cents"))
    )
    product = Window.partitionBy("product_id")
    # On its first day a version comes before that day's sales.
    so_far = product.orderBy("day", F.col("valid_from").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    placed = starts.unionByName(daily, allowMissingColumns=True).withColumn(
        "valid_from", F.coalesce(F.last("valid_from", True).over(so_far), F.min("valid_from").over(product))
    )
    summed = (
        placed.where("valid_from IS NOT NULL")
        .groupBy("product_id", "valid_from")
        .agg(
            F.max("period").alias("p"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"),
        )
    )
    return summed.select(
        "product_id",
        "valid_from",
        "p.valid_to",
        "p.list_price",
        "p.unit_cost",
        "units",
        money_from_cents("cents").alias("revenue"),
        money_from_cents(F.col("cents") - F.col("units") * price_cents(F.col("p.unit_cost"))).alias("profit"),
    )


# The walk-in account stands for many buyers, who have no baskets together.
GUEST = 1


def products_bought_together(sales: DataFrame, least_baskets: int = 2, least_share: float = 0.0001) -> DataFrame:
    """The sets of two or more products that customers often buy on one day.

    A basket is what one customer bought on one date.  A set counts if it is
    part of ``least_baskets`` baskets and of ``least_share`` of all.  Sets are
    grown from frequent ones on machines that each hold the baskets of some
    products (FP-growth), so pairs of products are never all written out.
    """
    bought = sales.where((F.col("quantity") > 0) & (F.col("customer_id") != GUEST) & F.col("product_id").isNotNull())
    path = scratch_path(sales.sparkSession, "baskets")
    bought.groupBy("customer_id", "date").agg(F.collect_set("product_id").alias("items")).select("items").write.parquet(path)
    baskets = sales.sparkSession.read.schema("items array<bigint>").parquet(path)
    n = baskets.count()
    least = max(least_baskets, math.ceil(least_share * n))
    # The half keeps the product with n from rounding up to the next count.
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("n_baskets"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("freq").alias("own"))
    each = sets.select("*", F.explode("products").alias("product")).join(single, "product")
    support = F.col("n_baskets") / F.lit(float(max(n, 1)))
    return each.groupBy("products", "n_baskets").agg(F.product(F.col("own") / F.lit(float(max(n, 1)))).alias("chance")).select(
        "products", "n_baskets", support.alias("support"), (support / F.col("chance")).alias("lift")
    )
