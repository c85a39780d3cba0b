"""Product analyses: best sellers, per-store rankings, category roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.money import line_cents, money_from_cents, rounded_ratio
from retailstar.operators.facts import with_line_total, with_unit_cost
from retailstar.plans.profit import profit_margin
from retailstar.plans.revenue import growth_by


def _by_product(sales: DataFrame, *extra) -> DataFrame:
    """Sales reduced to revenue cents and units per product id (and any
    extra grouping columns), before any join."""
    return sales.groupBy("product_id", *extra).agg(
        F.sum(line_cents()).alias("cents"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
    )


def _join_products(agg: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    # Inner join: NULL and unknown product ids drop; an id held by k rows
    # counts its sales k times.
    return agg.join(products.select("product_id", *cols), "product_id")


def _top_names(sales: DataFrame, products: DataFrame, measure: str, n: int) -> DataFrame:
    per_name = (
        _join_products(_by_product(sales), products, "product_name")
        .groupBy("product_name")
        .agg(F.sum("cents").alias("cents"), F.sum("units").alias("units"))
    )
    return per_name.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last("product_name")).limit(n)


def top_products_by_quantity(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most units sold."""
    return _top_names(sales, products, "units", n).select(
        "product_name", F.col("units").cast("bigint").alias("total_quantity_sold")
    )


def top_products_by_revenue(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most revenue."""
    return _top_names(sales, products, "cents", n).select(
        "product_name", money_from_cents("cents").alias("total_revenue")
    )


def _by_store_and_product(sales: DataFrame, products: DataFrame, stores: DataFrame, *cols):
    agg = sales.groupBy("store_id", "product_id").agg(
        F.sum(line_cents()).alias("cents"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
    )
    product_cols = [c for c in cols if c in ("product_name", "category")]
    store_cols = [c for c in cols if c in ("store_name", "region")]
    joined = _join_products(agg, products, *product_cols)
    return joined.join(stores.select("store_id", *store_cols), "store_id")


def top_products_per_store(
    sales: DataFrame, stores: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Per store name, the product names ranked ``n`` or better by revenue.

    Ties share a rank, so a store can return more than ``n`` rows.  Spark
    applies the rank limit inside each partition before the window's
    shuffle, so only candidate rows move.
    """
    groups = (
        _by_store_and_product(sales, products, stores, "store_name", "product_name")
        .groupBy("store_name", "product_name")
        .agg(F.sum("cents").alias("cents"))
    )
    w = Window.partitionBy("store_name").orderBy(F.desc("cents"))
    ranked = groups.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)
    return ranked.orderBy(
        F.asc_nulls_last("store_name"), "rank", F.asc_nulls_last("product_name")
    ).select("store_name", "product_name", money_from_cents("cents").alias("product_revenue"))


def category_rollup(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Units and revenue per (category, store name), per category and overall.

    One ``ROLLUP`` over the sales reduced per (store, product).  A rollup
    of no rows has no grand-total row, so a placeholder total with NULL
    measures is added and merged into the real one when it exists.  NULL
    keys are labelled after sorting, so the totals sort last.
    """
    joined = _by_store_and_product(sales, products, stores, "store_name", "category")
    levels = joined.rollup("category", "store_name").agg(
        F.sum("units").alias("units"),
        F.sum("cents").alias("cents"),
        F.grouping_id().alias("level"),
    )
    placeholder = sales.sparkSession.createDataFrame(
        [(None, None, None, None, 3)],
        "category string, store_name string, units bigint, cents bigint, level bigint",
    )
    merged = (
        levels.unionByName(placeholder)
        .groupBy("category", "store_name", "level")
        .agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))
    )
    return merged.orderBy(
        F.asc_nulls_last("category"), F.asc_nulls_last("store_name"), "level"
    ).select(
        F.coalesce("category", F.lit("ALL CATEGORIES")).alias("category"),
        F.coalesce("store_name", F.lit("ALL STORES")).alias("store_name"),
        F.col("units").cast("bigint").alias("total_quantity_sold"),
        money_from_cents("cents").alias("total_revenue"),
    )


def category_revenue_by_region(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Units, revenue and revenue share of each category within each region."""
    groups = (
        _by_store_and_product(sales, products, stores, "region", "category")
        .groupBy("category", "region")
        .agg(F.sum("units").alias("units"), F.sum("cents").alias("cents"))
    )
    groups = groups.withColumn("region_cents", F.sum("cents").over(Window.partitionBy("region")))
    return groups.select(
        "category",
        "region",
        F.col("units").cast("bigint").alias("units"),
        money_from_cents("cents").alias("revenue"),
        rounded_ratio(F.col("cents"), F.col("region_cents"), 10000).alias("share_pct"),
    ).orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("category"))


def growth_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Month-over-month growth within each product category."""
    return growth_by(sales, products, "product_id", "category")


def profit_margin_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per category; unknown products are left out."""
    return profit_margin(sales, products, "category")


def profit_margin_by_brand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per product brand; unknown products are
    left out and a NULL brand is its own group."""
    return profit_margin(sales, products, "brand")


def profit_margin_by_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per month over every sale."""
    return profit_margin(sales, products, "sale_month")


def sales_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with its product's unit cost, line total and profit."""
    base = with_line_total(sales.select("transaction_id", "product_id", "quantity", "unit_price"))
    costed = with_unit_cost(base, products)
    profit = (F.col("total_amount") - F.col("quantity") * F.col("unit_cost")).cast("decimal(12,2)")
    return costed.select(
        "transaction_id", "product_id", "quantity", "unit_price", "unit_cost",
        "total_amount", profit.alias("profit"),
    )
