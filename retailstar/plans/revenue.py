"""Revenue trends over the sales feed alone: totals, months, days, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.dates import calendar_columns, month_start
from retailstar.functions.money import line_cents, money_from_cents, price_cents, rounded_ratio

def _revenue_cents():
    return F.sum(line_cents()).alias("cents")


def total_revenue(sales: DataFrame) -> DataFrame:
    """One row: the revenue of every sales line; NULL without sales."""
    return sales.agg(money_from_cents(F.sum(line_cents())).alias("total_revenue"))


def _monthly_cents(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_start("date").alias("sale_month")).agg(_revenue_cents())


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month with sales, oldest first."""
    return (
        _monthly_cents(sales)
        .select("sale_month", money_from_cents("cents").alias("monthly_revenue"))
        .orderBy("sale_month")
    )


def growth_columns(cents: str, prev: str, revenue: str):
    """Revenue, the previous period's revenue and the growth fraction."""
    return [
        money_from_cents(cents).alias(revenue),
        money_from_cents(prev).alias("prev_month_revenue"),
        rounded_ratio(F.col(cents) - F.col(prev), F.col(prev), 100).alias("growth_pct"),
    ]


def growth_within(monthly: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("sale_month")
    return monthly.withColumn("prev", F.lag("cents").over(w)).select(
        key, "sale_month", *growth_columns("cents", "prev", "monthly_revenue")
    ).orderBy(F.asc_nulls_last(key), "sale_month")


def growth_by(sales: DataFrame, dim: DataFrame, key: str, by: str) -> DataFrame:
    """Month-over-month growth within each value of a dimension attribute.

    Sales are summed per (key, month) before joining ``dim`` on ``key``
    (inner: NULL and unknown keys drop, a key held by k rows counts k
    times); ``by`` groups exactly as stored, NULL being its own group.
    """
    monthly = (
        sales.groupBy(key, month_start("date").alias("sale_month"))
        .agg(F.sum(line_cents()).alias("cents"))
        .join(dim.select(key, by), key)
        .groupBy(by, "sale_month")
        .agg(F.sum("cents").alias("cents"))
    )
    return growth_within(monthly, by)


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Each month's revenue against the latest earlier month with sales.

    The window runs over one row per month, so its single partition holds
    a few hundred rows whatever the data size.
    """
    w = Window.orderBy("sale_month")
    months = _monthly_cents(sales).withColumn("prev", F.lag("cents").over(w))
    return months.select(
        "sale_month", *growth_columns("cents", "prev", "monthly_revenue")
    ).orderBy("sale_month")


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier, in percent.

    A range frame of exactly -12 months over a month index finds that
    month when it has sales, in the same single pass over the sales.
    """
    months = _monthly_cents(sales).withColumn(
        "month_index", F.year("sale_month") * 12 + F.month("sale_month")
    )
    year_ago = Window.orderBy("month_index").rangeBetween(-12, -12)
    joined = months.withColumn("prev", F.first("cents").over(year_ago))
    return joined.select(
        "sale_month",
        money_from_cents("cents").alias("monthly_revenue"),
        money_from_cents("prev").alias("prev_year_revenue"),
        rounded_ratio(F.col("cents") - F.col("prev"), F.col("prev"), 10000).alias("yoy_growth_pct"),
    ).orderBy("sale_month")


def _daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("date").alias("sale_date")).agg(
        _revenue_cents(),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and line count per calendar day with sales."""
    return _daily(sales).select(
        "sale_date", money_from_cents("cents").alias("revenue"), "units", "n_lines"
    ).orderBy("sale_date")


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Revenue and line counts per ISO weekday.

    Sales are first reduced to one row per day; the calendar attributes are
    then derived for those days only and the days rolled up by weekday.
    """
    days = _daily(sales)
    cal = calendar_columns("sale_date")
    return (
        days.select(
            cal["day_of_week"].alias("day_of_week"),
            cal["day_name"].alias("day_name"),
            cal["is_weekend"].alias("is_weekend"),
            "cents",
            "n_lines",
        )
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(F.sum("cents").alias("cents"), F.sum("n_lines").cast("bigint").alias("n_lines"))
        .select(
            "day_of_week", "day_name", "is_weekend",
            money_from_cents("cents").alias("revenue"), "n_lines",
        )
        .orderBy("day_of_week")
    )


def kpi_summary(sales: DataFrame) -> DataFrame:
    """One row of headline figures over every sales line."""
    row = sales.agg(
        F.sum(line_cents()).alias("cents"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("n_units"),
        F.countDistinct("customer_id").alias("n_buyers"),
        F.countDistinct("product_id").alias("n_products"),
    )
    return row.select(
        money_from_cents("cents").alias("total_revenue"),
        "n_lines",
        "n_units",
        "n_buyers",
        "n_products",
        rounded_ratio(F.col("cents"), F.col("n_lines"), 1).alias("avg_line_value"),
    )


def late_arrivals_by_month(sales: DataFrame) -> DataFrame:
    """Per sale month, lines and revenue that arrived after the month closed."""
    month = month_start("date")
    late = F.to_date("created_at") > F.last_day("date")
    return (
        sales.groupBy(month.alias("sale_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(late).alias("n_late"),
            F.coalesce(F.sum(F.when(late, line_cents())), F.lit(0)).alias("late_cents"),
            F.max("created_at").alias("last_arrival"),
        )
        .select(
            "sale_month", "n_rows", "n_late",
            money_from_cents("late_cents").alias("late_revenue"), "last_arrival",
        )
        .orderBy("sale_month")
    )


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    """Distinct buying customer ids and all lines per month."""
    return (
        sales.groupBy(month_start("date").alias("sale_month"))
        .agg(
            F.countDistinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .orderBy("sale_month")
    )


def distinct_estimate(col: str, lg_k: int = 14):
    """Distinct count estimated with a DataSketches HLL sketch of 2^lg_k
    buckets (relative standard error about 1.04 / sqrt(2^lg_k), 0.8% at
    14).  Sketches are built map-side and merged, so no per-value shuffle
    is needed; NULLs are ignored."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_monthly_active_customers(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per month."""
    return (
        sales.groupBy(month_start("date").alias("sale_month"))
        .agg(distinct_estimate("customer_id", lg_k).alias("est_active_customers"))
        .orderBy("sale_month")
    )


def line_totals(sales: DataFrame) -> DataFrame:
    """Every sales line with its total recomputed as quantity x unit price."""
    return sales.select(
        "transaction_id",
        "created_at",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("total_amount"),
    )


def promotion_summary_by_month(sales: DataFrame) -> DataFrame:
    """Per sale month, lines, units, revenue and discount of sales with and
    without a promotion, to size what promotions carry.

    ``promoted`` is true when the line has a promotion id.  An omitted
    discount counts as 0.00, the warehouse default.  One row per month and
    ``promoted`` value with sales.
    """
    promoted = F.col("promotion_id").isNotNull()
    return (
        sales.groupBy(month_start("date").alias("sale_month"), promoted.alias("promoted"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum(line_cents()).alias("cents"),
            F.sum(F.coalesce(price_cents("discount_amount"), F.lit(0))).alias("discount_cents"),
        )
        .select(
            "sale_month", "promoted", "n_lines", "units",
            money_from_cents("cents").alias("revenue"),
            money_from_cents("discount_cents").alias("discount"),
        )
        .orderBy("sale_month", "promoted")
    )


def unusual_sales_days(sales: DataFrame, least_days: int = 16, limit: float = 3.5) -> DataFrame:
    """Every day's revenue against what its month and weekday suggest.

    Expected is the month's median day times the weekday's median level, and
    the score is how many robust standard deviations a day is off, so that
    the unusual days themselves hardly move the measure.  Months with sales
    on fewer than ``least_days`` days are left out.  Days without sales
    between a month's first and last count as revenue 0.
    """
    daily = sales.groupBy(F.col("date").alias("sale_date")).agg(_revenue_cents())
    # From here on there is one row a day.
    months = daily.groupBy(month_start("sale_date").alias("month")).agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"), F.count(F.lit(1)).alias("n")
    )
    every = months.where(F.col("n") >= least_days).select("month", F.explode(F.sequence("first", "last")).alias("sale_date"))
    days = every.join(daily, "sale_date", "left").na.fill(0, ["cents"])
    days = days.withColumn("revenue", F.col("cents") / 100)

    def over(value: str, frame: DataFrame, *keys: str) -> DataFrame:
        return frame.groupBy(*keys).agg(F.median(value).alias(f"median_{value}"))

    levels = days.join(over("revenue", days, "month"), "month").withColumns({
        "level": F.try_divide("revenue", "median_revenue"), "weekday": F.weekday("sale_date"),
    })
    expected = levels.join(over("level", levels, "weekday"), "weekday")
    expected = expected.withColumn("expected", F.col("median_revenue") * F.col("median_level"))
    off = expected.withColumn("deviation", F.try_divide("revenue", "expected") - 1).withColumn("off", F.abs("deviation"))
    scored = off.crossJoin(over("off", off))  # with a single row
    score = F.try_divide(F.col("deviation"), 1.4826 * F.col("median_off"))
    return scored.select(
        "sale_date",
        money_from_cents("cents").alias("revenue"),
        F.col("expected").alias("expected_revenue"),
        score.alias("score"),
        F.coalesce(F.abs(score) > limit, F.lit(False)).alias("is_unusual"),
    ).orderBy("sale_date")
