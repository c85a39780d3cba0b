"""Store and region analyses: regional trends, order value, targets, profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.dates import month_start
from retailstar.functions.money import line_cents, money_from_cents, rounded_ratio
from retailstar.plans.profit import profit_by_product, profit_margin
from retailstar.plans.revenue import growth_by

# Fixed monthly revenue targets per region, in whole currency units.
REGION_TARGETS = (("North", 50000), ("South", 45000), ("East", 60000), ("West", 55000))


def _by_store(sales: DataFrame, *extra) -> DataFrame:
    """Sales reduced to revenue cents, units and lines per store id (and
    any extra grouping columns), before any join."""
    return sales.groupBy("store_id", *extra).agg(
        F.sum(line_cents()).alias("cents"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def _join_stores(agg: DataFrame, stores: DataFrame, *cols: str) -> DataFrame:
    # Inner join: NULL and unknown store ids drop; a store id held by k
    # rows counts its sales k times.
    return agg.join(stores.select("store_id", *cols), "store_id")


def _sum_cents():
    return F.sum("cents").alias("cents")


def running_revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily revenue per region with its running total since the first sale."""
    daily = (
        _join_stores(_by_store(sales, F.col("date").alias("sale_date")), stores, "region")
        .groupBy("sale_date", "region")
        .agg(_sum_cents())
    )
    w = Window.partitionBy("region").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "sale_date",
        "region",
        money_from_cents("cents").alias("daily_sales"),
        money_from_cents(F.sum("cents").over(w), 32).alias("running_total_sales"),
    ).orderBy(F.asc_nulls_last("region"), "sale_date")


def monthly_revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per month and store region."""
    return (
        _join_stores(_by_store(sales, month_start("date").alias("sale_month")), stores, "region")
        .groupBy("sale_month", "region")
        .agg(_sum_cents())
        .select("sale_month", "region", money_from_cents("cents").alias("monthly_revenue"))
        .orderBy("sale_month", F.asc_nulls_last("region"))
    )


def store_monthly_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units and lines per store id, store name and month."""
    return (
        _join_stores(_by_store(sales, month_start("date").alias("sale_month")), stores, "store_name")
        .groupBy("store_id", "store_name", "sale_month")
        .agg(_sum_cents(), F.sum("units").alias("units"), F.sum("n_lines").alias("n_lines"))
        .select(
            "store_id", "store_name", "sale_month",
            money_from_cents("cents").alias("revenue"),
            F.col("units").cast("bigint").alias("units"),
            F.col("n_lines").cast("bigint").alias("n_lines"),
        )
        .orderBy("store_id", "store_name", "sale_month")
    )


def average_order_value(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Mean line value per store name, highest first."""
    return (
        _join_stores(_by_store(sales), stores, "store_name")
        .groupBy("store_name")
        .agg(_sum_cents(), F.sum("n_lines").alias("n_lines"))
        .select("store_name", rounded_ratio("cents", "n_lines", 1).alias("avg_order_value"))
        .orderBy(F.desc_nulls_last("avg_order_value"), F.asc_nulls_last("store_name"))
    )


def region_ranking(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Regions by revenue; ties share a rank.  The window sees one row per
    region."""
    regions = _join_stores(_by_store(sales), stores, "region").groupBy("region").agg(_sum_cents())
    w = Window.orderBy(F.desc("cents"))
    return regions.select(
        "region",
        money_from_cents("cents").alias("revenue"),
        F.rank().over(w).cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", F.asc_nulls_last("region"))


def _targets_frame(spark: SparkSession, targets) -> DataFrame:
    if isinstance(targets, DataFrame):
        return targets
    return spark.createDataFrame(list(targets), "region string, monthly_target int")


def _versus_target(joined: DataFrame, *keys: str) -> DataFrame:
    actual = F.coalesce(F.col("cents"), F.lit(0))
    target_cents = F.col("monthly_target").cast("bigint") * 100
    return joined.select(
        *keys,
        "monthly_target",
        money_from_cents(actual).alias("actual_sales"),
        money_from_cents(actual - target_cents, 23).alias("variance"),
        rounded_ratio(actual, target_cents, 10000).alias("achievement_pct"),
    )


def target_vs_actual(
    sales: DataFrame,
    stores: DataFrame,
    targets=REGION_TARGETS,
    start: str = "2023-01-01",
    end: str = "2023-02-01",
) -> DataFrame:
    """Revenue of ``[start, end)`` per target region against its target.

    The date range is a plain comparison on the sale date, so it reaches
    the Parquet scan as a pushed filter.
    """
    in_period = sales.where(
        (F.col("date") >= F.to_date(F.lit(start))) & (F.col("date") < F.to_date(F.lit(end)))
    )
    actual = _join_stores(_by_store(in_period), stores, "region").groupBy("region").agg(_sum_cents())
    plan = _targets_frame(sales.sparkSession, targets)
    return _versus_target(plan.join(actual, "region", "left"), "region").orderBy("region")


def target_vs_actual_by_month(
    sales: DataFrame, stores: DataFrame, region_targets: DataFrame
) -> DataFrame:
    """Every region and month of the target plan against that month's revenue."""
    actual = (
        _join_stores(_by_store(sales, month_start("date").alias("target_month")), stores, "region")
        .groupBy("region", "target_month")
        .agg(_sum_cents())
    )
    plan = region_targets.select("region", "target_month", "monthly_target")
    joined = plan.join(actual, ["region", "target_month"], "left")
    return _versus_target(joined, "region", "target_month").orderBy("region", "target_month")


def growth_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Month-over-month growth within each region."""
    return growth_by(sales, stores, "store_id", "region")


def growth_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Month-over-month growth within each store name."""
    return growth_by(sales, stores, "store_id", "store_name")


def approx_order_value_quantiles(
    sales: DataFrame, stores: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of line value per store name.

    Quantile sketches are built map-side and merged, so a store holding
    most of the lines is not gathered in one task.  The rank error is at
    most 1/accuracy of the store's line count.
    """
    lines = sales.select("store_id", line_cents().alias("cents"))
    names = stores.select("store_id", "store_name")
    q = F.percentile_approx("cents", [0.5, 0.9], accuracy)
    return (
        lines.join(names, "store_id")
        .groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
        .select(
            "store_name",
            "n_orders",
            (F.col("q")[0] / 100).cast("double").alias("median_order_value"),
            (F.col("q")[1] / 100).cast("double").alias("p90_order_value"),
        )
        .orderBy("store_name")
    )


def profit_margin_by_region(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, profit and margin per store region."""
    return profit_margin(sales, products, "region", stores)


def profit_margin_by_store(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, profit and margin per store name."""
    return profit_margin(sales, products, "store_name", stores)


def most_profitable_stores(
    sales: DataFrame, products: DataFrame, stores: DataFrame, n: int = 5
) -> DataFrame:
    """The ``n`` store names with the largest summed known profit."""
    per = profit_by_product(sales, products, "store_id")
    return (
        _join_stores(per, stores, "store_name")
        .groupBy("store_name")
        .agg(F.sum("profit_cents").alias("profit_cents"))
        .orderBy(F.desc_nulls_last("profit_cents"), F.asc_nulls_last("store_name"))
        .limit(n)
        .select("store_name", money_from_cents("profit_cents").alias("total_profit"))
    )
