"""Customer analyses: frequent buyers, signup cohorts and RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.dates import month_start, months_between_starts
from retailstar.functions.money import line_cents, money_from_cents, rounded_ratio
from retailstar.operators.ranking import with_tiles
from retailstar.plans.revenue import distinct_estimate

# Recency of the RFM metrics is measured up to this day.
RFM_AS_OF = "2025-01-01"

# Segment labels by RFM score, first match wins:
# Champion r, f, m >= 4; Loyal r, f, m >= 3; New r >= 4 and f, m <= 2;
# At Risk r <= 2 and f, m >= 3; everyone else Others.
SEGMENTS = ("Champion", "Loyal", "New", "At Risk", "Others")


def frequent_buyers(
    sales: DataFrame, customers: DataFrame, min_orders: int = 3, n: int = 10
) -> DataFrame:
    """The ``n`` biggest spenders among customers with ``min_orders`` or more.

    Sales are summed per customer id before the join, so the guest account's
    lines are combined map-side instead of meeting in one join task.
    """
    per_id = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(line_cents()).alias("cents")
    )
    names = customers.select("customer_id", "first_name", "last_name")
    groups = (
        per_id.join(names, "customer_id")
        .groupBy("customer_id", "first_name", "last_name")
        .agg(F.sum("orders").alias("total_orders"), F.sum("cents").alias("cents"))
        .where(F.col("total_orders") >= min_orders)
    )
    return groups.orderBy(
        F.desc("cents"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("first_name"),
        F.asc_nulls_last("last_name"),
    ).limit(n).select(
        "customer_id", "first_name", "last_name",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money_from_cents("cents").alias("total_spent"),
    )


def revenue_by_customer_city(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, lines and distinct buyers per customer city.

    Cities group exactly as stored.  Sales are summed per customer id
    before the join; a customer id held by k rows counts its sales k times,
    once under each row's city.
    """
    per_id = sales.groupBy("customer_id").agg(
        F.sum(line_cents()).alias("cents"), F.count(F.lit(1)).alias("n_lines")
    )
    joined = per_id.join(customers.select("customer_id", "city"), "customer_id")
    return (
        joined.groupBy("city")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.countDistinct("customer_id").alias("buyers"),
        )
        .select("city", money_from_cents("cents").alias("revenue"), "n_lines", "buyers")
        .orderBy(F.asc_nulls_last("city"))
    )


def customer_cohorts(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, cohort) of the customer rows with a signup
    date; the cohort is the signup month."""
    return (
        customers.where(F.col("signup_date").isNotNull())
        .select("customer_id", month_start("signup_date").alias("cohort"))
        .distinct()
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))


def _buyer_months(sales: DataFrame) -> DataFrame:
    # Distinct (customer, month) pairs: a partial aggregate collapses a hot
    # customer's lines in every task before the shuffle.
    return (
        sales.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("date").alias("order_month"))
        .distinct()
    )


def _period_buyers(sales: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(cohort, period, customer_id) for every cohort customer that bought
    in that period, once each."""
    return _buyer_months(sales).join(cohorts, "customer_id").select(
        "cohort",
        months_between_starts("order_month", "cohort").alias("period"),
        "customer_id",
    )


def cohort_activity(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers and their share of the cohort, per cohort and month offset."""
    cohorts = customer_cohorts(customers)
    active = (
        _period_buyers(sales, cohorts)
        .groupBy("cohort", "period")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return (
        active.join(cohort_sizes(cohorts), "cohort")
        .select(
            "cohort",
            "period",
            "cohort_size",
            "active_customers",
            rounded_ratio("active_customers", "cohort_size", 10000).alias("retention_pct"),
        )
        .orderBy("cohort", "period")
    )


def _pivot_periods(per_period: DataFrame, value: str, prefix: str, periods: int) -> list:
    return [
        F.max(F.when(F.col("period") == p, F.col(value))).alias(f"{prefix}m{p}_customers")
        for p in range(periods)
    ]


def cohort_retention(sales: DataFrame, customers: DataFrame, periods: int = 3) -> DataFrame:
    """Distinct buyers 0..periods-1 months after signup, and month-1
    retention relative to month 0.

    A cohort appears when any of its customers bought in any period; a
    period without buyers is NULL.
    """
    cohorts = customer_cohorts(customers)
    active = (
        _period_buyers(sales, cohorts)
        .groupBy("cohort", "period")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    wide = active.groupBy("cohort").agg(*_pivot_periods(active, "active", "", periods))
    return (
        wide.join(cohort_sizes(cohorts), "cohort")
        .select(
            "cohort",
            "cohort_size",
            *[f"m{p}_customers" for p in range(periods)],
            rounded_ratio("m1_customers", "m0_customers", 10000).alias("m1_retention_pct"),
        )
        .orderBy("cohort")
    )


def approx_cohort_retention(
    sales: DataFrame, customers: DataFrame, periods: int = 3, lg_k: int = 14
) -> DataFrame:
    """:func:`cohort_retention` with sketch estimates of the buyers.

    The sales lines are first collapsed to (customer, month) pairs by a
    map-side aggregate, the cheapest way to shrink them before the join;
    each (cohort, period) then keeps a mergeable HLL sketch of its customer
    ids instead of an exact count.
    """
    cohorts = customer_cohorts(customers)
    active = (
        _period_buyers(sales, cohorts)
        .groupBy("cohort", "period")
        .agg(distinct_estimate("customer_id", lg_k).alias("est"))
    )
    wide = active.groupBy("cohort").agg(*_pivot_periods(active, "est", "est_", periods))
    return (
        wide.join(cohort_sizes(cohorts), "cohort")
        .select(
            "cohort",
            "cohort_size",
            *[f"est_m{p}_customers" for p in range(periods)],
            (F.col("est_m1_customers") * 100 / F.col("est_m0_customers")).alias(
                "est_m1_retention_pct"
            ),
        )
        .orderBy("cohort")
    )


def first_signup_cohorts(customers: DataFrame) -> DataFrame:
    """One cohort per customer id: the month of its earliest known signup."""
    return (
        customers.where(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort"))
    )


def cohort_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime revenue per signup cohort and per cohort customer."""
    ids = first_signup_cohorts(customers)
    sizes = ids.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    spend = sales.groupBy("customer_id").agg(F.sum(line_cents()).alias("cents"))
    revenue = spend.join(ids, "customer_id").groupBy("cohort").agg(F.sum("cents").alias("cents"))
    cents = F.coalesce(F.col("cents"), F.lit(0))
    return (
        sizes.join(revenue, "cohort", "left")
        .select(
            "cohort",
            "cohort_size",
            money_from_cents(cents).alias("revenue"),
            rounded_ratio(cents, F.col("cohort_size"), 1).alias("revenue_per_customer"),
        )
        .orderBy("cohort")
    )


def signups_by_month(customers: DataFrame) -> DataFrame:
    """New customer ids per month of their earliest known signup."""
    return (
        first_signup_cohorts(customers)
        .groupBy(F.col("cohort").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("signup_month")
    )


def _rfm_cents(sales: DataFrame, as_of: str) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.max("date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(line_cents()).alias("monetary_cents"),
        F.max("date").alias("last_sale_date"),
    )


def customer_rfm_metrics(sales: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per sales customer id.

    The NULL id and ids unknown to the customer table are groups too.
    """
    return _rfm_cents(sales, as_of).select(
        "customer_id",
        "recency_days",
        "frequency",
        money_from_cents("monetary_cents").alias("monetary"),
        "last_sale_date",
    )


def segment_of(r, f, m):
    """The segment label of three RFM scores."""
    champion, loyal, new, at_risk, others = SEGMENTS
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), champion)
        .when((r >= 3) & (f >= 3) & (m >= 3), loyal)
        .when((r >= 4) & (f <= 2) & (m <= 2), new)
        .when((r <= 2) & (f >= 3) & (m >= 3), at_risk)
        .otherwise(others)
    )


def rfm_scores(sales: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """RFM metrics with quintile scores over every sales customer id.

    Each score is a global five-way tiling: recency descending, frequency
    and spend ascending, ties by customer id with NULL last.  The three
    tilings come from one distributed range sort (``with_tiles``), never a
    single-partition window.
    """
    m = _rfm_cents(sales, as_of)
    scored = with_tiles(
        m,
        {
            "r_score": (F.col("recency_days"), True),
            "f_score": (F.col("frequency"), False),
            "m_score": (F.col("monetary_cents"), False),
        },
        "customer_id",
        5,
    )
    return scored.withColumn(
        "segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )


RFM_COLUMNS = (
    "customer_id", "first_name", "last_name", "recency_days", "frequency",
    "monetary", "r_score", "f_score", "m_score", "segment",
)


def rfm_segments_all(
    sales: DataFrame, customers: DataFrame, as_of: str = RFM_AS_OF
) -> DataFrame:
    """Scores and segment of every scored customer id found in the
    customer table; a repeated id gives one row per customers row."""
    scored = rfm_scores(sales, as_of).withColumn("monetary", money_from_cents("monetary_cents"))
    names = customers.select("customer_id", "first_name", "last_name")
    return scored.join(names, "customer_id").select(*RFM_COLUMNS)


def rfm_segments(
    sales: DataFrame, customers: DataFrame, n: int = 20, as_of: str = RFM_AS_OF
) -> DataFrame:
    """The ``n`` scored customers with the highest spend."""
    return (
        rfm_segments_all(sales, customers, as_of)
        .orderBy(
            F.desc("monetary"),
            F.asc_nulls_last("customer_id"),
            F.asc_nulls_last("first_name"),
            F.asc_nulls_last("last_name"),
        )
        .limit(n)
    )


def rfm_segment_counts(
    sales: DataFrame, customers: DataFrame, as_of: str = RFM_AS_OF
) -> DataFrame:
    """Rows, distinct customers and spend per segment."""
    return (
        rfm_segments_all(sales, customers, as_of)
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("customer_id").alias("n_customers"),
            F.sum("monetary").cast("decimal(32,2)").alias("monetary"),
        )
        .orderBy("segment")
    )


def buyer_movements_by_month(sales: DataFrame) -> DataFrame:
    """New, retained, reactivated and lost buyers per month, with the revenue
    of each group.

    A buyer is new in the first month with a sale, retained after a sale in
    the month just before and reactivated otherwise.  Lost are the buyers of
    the month just before without a sale in this one.
    """
    monthly = (
        sales.where("customer_id IS NOT NULL")
        .groupBy("customer_id", F.trunc("date", "month").alias("sale_month"))
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    )
    last = F.lag("sale_month").over(Window.partitionBy("customer_id").orderBy("sale_month"))
    before = F.add_months("sale_month", -1)
    kind = F.when(last.isNull(), "new").when(last == before, "retained").otherwise("reactivated")
    groups = ("new", "retained", "reactivated")
    counted = (
        monthly.withColumn("kind", kind)
        .groupBy("sale_month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            *[F.count_if(F.col("kind") == g).alias(f"{g}_buyers") for g in groups],
            *[
                F.coalesce(F.sum(F.when(F.col("kind") == g, F.col("revenue"))), F.lit(0))
                .cast("decimal(22,2)")
                .alias(f"{g}_revenue")
                for g in groups
            ],
        )
    )
    # One row a month: the window holds a few hundred rows at any size.
    months = F.year("sale_month") * 12 + F.month("sale_month")
    just_before = F.sum("buyers").over(Window.orderBy(months).rangeBetween(-1, -1))
    lost = F.coalesce(just_before, F.lit(0)) - F.col("retained_buyers")
    return counted.select(
        "sale_month",
        *[f"{g}_buyers" for g in groups],
        lost.alias("lost_buyers"),
        *[f"{g}_revenue" for g in groups],
    ).orderBy("sale_month")
