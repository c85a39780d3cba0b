"""One job per analysis: read the raw feeds from a folder and run it.

Each job takes the Spark session and the folder holding the feeds
(``sales_transactions.parquet``, ``customers.parquet``, ...) and returns a
DataFrame.  Jobs that write (loads, exports, layouts) write below the
session's warehouse folder unless given a destination, and return a small
report or the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import checks
from retailstar.plans import activity, assortment
from retailstar.plans import customers as cu
from retailstar.plans import generate as ge
from retailstar.plans import products as pr
from retailstar.plans import quarantine
from retailstar.plans import revenue as rv
from retailstar.plans import stores as st
from retailstar.plans import warehouse as wh
from retailstar.session import scratch_path, warehouse_path
from retailstar.sources import landing as ld
from retailstar.sources.feeds import Feeds

WAREHOUSE_DATABASE = "retail_warehouse"


def _feeds(spark: SparkSession, source_dir: str) -> Feeds:
    return Feeds(spark, source_dir)


def _raw_tables(f: Feeds) -> dict[str, DataFrame]:
    return {
        "customers": f.customers,
        "stores": f.stores,
        "products": f.products,
        "sales_transactions": f.sales,
    }


# Revenue over the sales feed alone.

def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline revenue of every sales line."""
    return rv.total_revenue(_feeds(spark, source_dir).sales)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month, oldest first."""
    return rv.monthly_revenue(_feeds(spark, source_dir).sales)


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the previous month with sales, as a growth fraction."""
    return rv.monthly_growth(_feeds(spark, source_dir).sales)


def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier, in percent."""
    return rv.yoy_growth(_feeds(spark, source_dir).sales)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per day: the dashboard's base series."""
    return rv.daily_revenue(_feeds(spark, source_dir).sales)


def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue is far from what their month and weekday suggest."""
    return rv.unusual_sales_days(_feeds(spark, source_dir).sales)


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per ISO weekday, with calendar names and the weekend flag."""
    return rv.revenue_by_weekday(_feeds(spark, source_dir).sales)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline figures: revenue, lines, units, buyers, products, average line."""
    return rv.kpi_summary(_feeds(spark, source_dir).sales)


def late_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, lines and revenue that arrived after the month closed."""
    return rv.late_arrivals_by_month(_feeds(spark, source_dir).sales)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying customers and all lines per month."""
    return rv.monthly_active_customers(_feeds(spark, source_dir).sales)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-estimated distinct buyers per month, for very large volumes."""
    return rv.approx_monthly_active_customers(_feeds(spark, source_dir).sales)


def promotion_summary_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, lines, units, revenue and discount with and without a promotion."""
    return rv.promotion_summary_by_month(_feeds(spark, source_dir).sales)


def line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with its total recomputed as quantity x unit price."""
    return rv.line_totals(_feeds(spark, source_dir).sales)


def line_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose register total is missing or wrong, for reconciliation."""
    return checks.line_total_mismatches(_feeds(spark, source_dir).sales)


# Stores and regions.

def running_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per region with its running total."""
    f = _feeds(spark, source_dir)
    return st.running_revenue_by_region(f.sales, f.stores)


def monthly_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month and store region."""
    f = _feeds(spark, source_dir)
    return st.monthly_revenue_by_region(f.sales, f.stores)


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per store id, store name and month."""
    f = _feeds(spark, source_dir)
    return st.store_monthly_revenue(f.sales, f.stores)


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average line value per store name, highest first."""
    f = _feeds(spark, source_dir)
    return st.average_order_value(f.sales, f.stores)


def region_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store regions ranked by revenue; ties share a rank."""
    f = _feeds(spark, source_dir)
    return st.region_ranking(f.sales, f.stores)


def target_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """January 2023 regional revenue against the fixed regional targets."""
    f = _feeds(spark, source_dir)
    return st.target_vs_actual(f.sales, f.stores)


def target_vs_actual_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every region and month of the target plan against its revenue."""
    f = _feeds(spark, source_dir)
    return st.target_vs_actual_by_month(f.sales, f.stores, f.region_targets)


def growth_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue growth within each region."""
    f = _feeds(spark, source_dir)
    return st.growth_by_region(f.sales, f.stores)


def growth_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue growth within each store name."""
    f = _feeds(spark, source_dir)
    return st.growth_by_store(f.sales, f.stores)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile line value per store name."""
    f = _feeds(spark, source_dir)
    return st.approx_order_value_quantiles(f.sales, f.stores)


def profit_margin_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per store region."""
    f = _feeds(spark, source_dir)
    return st.profit_margin_by_region(f.sales, f.products, f.stores)


def profit_margin_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per store name."""
    f = _feeds(spark, source_dir)
    return st.profit_margin_by_store(f.sales, f.products, f.stores)


def most_profitable_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five store names with the highest total profit."""
    f = _feeds(spark, source_dir)
    return st.most_profitable_stores(f.sales, f.products, f.stores)


# Products.

def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product names with the most units sold."""
    f = _feeds(spark, source_dir)
    return pr.top_products_by_quantity(f.sales, f.products)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product names with the most revenue."""
    f = _feeds(spark, source_dir)
    return pr.top_products_by_revenue(f.sales, f.products)


def top_products_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store name, the product names ranked in the top three by revenue."""
    f = _feeds(spark, source_dir)
    return pr.top_products_per_store(f.sales, f.stores, f.products)


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue by category and store, with category subtotals and a grand total."""
    f = _feeds(spark, source_dir)
    return pr.category_rollup(f.sales, f.products, f.stores)


def category_revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and revenue share of each category within each region."""
    f = _feeds(spark, source_dir)
    return pr.category_revenue_by_region(f.sales, f.products, f.stores)


def growth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue growth within each product category."""
    f = _feeds(spark, source_dir)
    return pr.growth_by_category(f.sales, f.products)


def profit_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per product category."""
    f = _feeds(spark, source_dir)
    return pr.profit_margin_by_category(f.sales, f.products)


def profit_margin_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per product brand."""
    f = _feeds(spark, source_dir)
    return pr.profit_margin_by_brand(f.sales, f.products)


def profit_margin_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per month, for the margin trend."""
    f = _feeds(spark, source_dir)
    return pr.profit_margin_by_month(f.sales, f.products)


def sales_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with its product's unit cost, line total and profit."""
    f = _feeds(spark, source_dir)
    return pr.sales_profit(f.sales, f.products)


# Customers.

def frequent_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten biggest spenders among customers with at least three orders."""
    f = _feeds(spark, source_dir)
    return cu.frequent_buyers(f.sales, f.customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup cohort, distinct buyers in months 0-2 and month-1 retention."""
    f = _feeds(spark, source_dir)
    return cu.cohort_retention(f.sales, f.customers)


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full cohort matrix: buyers and share of the cohort per month offset."""
    f = _feeds(spark, source_dir)
    return cu.cohort_activity(f.sales, f.customers)


def approx_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention with sketch-estimated buyer counts."""
    f = _feeds(spark, source_dir)
    return cu.approx_cohort_retention(f.sales, f.customers)


def cohort_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime revenue per signup cohort and per cohort customer."""
    f = _feeds(spark, source_dir)
    return cu.cohort_value(f.sales, f.customers)


def revenue_by_customer_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and distinct buyers per customer city."""
    f = _feeds(spark, source_dir)
    return cu.revenue_by_customer_city(f.sales, f.customers)


def signups_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customer ids per month of their earliest signup."""
    return cu.signups_by_month(_feeds(spark, source_dir).customers)


def customer_rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend of every sales customer id."""
    return cu.customer_rfm_metrics(_feeds(spark, source_dir).sales)


def rfm_segments_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM quintile scores and segment of every scored customer."""
    f = _feeds(spark, source_dir)
    return cu.rfm_segments_all(f.sales, f.customers)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores and segments of the 20 biggest spenders."""
    f = _feeds(spark, source_dir)
    return cu.rfm_segments(f.sales, f.customers)


def rfm_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, customers and spend per RFM segment."""
    f = _feeds(spark, source_dir)
    return cu.rfm_segment_counts(f.sales, f.customers)


def buyer_movements_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, reactivated and lost buyers per month."""
    return cu.buyer_movements_by_month(_feeds(spark, source_dir).sales)


def rolling_active_customers(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Exact distinct buyers of the last 7, 30, 90 and 365 days, from daily
    bitmaps stored at ``path``."""
    stored = path or scratch_path(spark, "daily-buyers")
    activity.daily_buyers(_feeds(spark, source_dir).sales).write.parquet(stored)
    return activity.rolling_active_customers(spark.read.parquet(stored))


def buyer_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers keep buying after their first purchase."""
    return activity.buyer_survival(_feeds(spark, source_dir).sales)


# Current dimension versions.

def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer id: its latest version by created_at."""
    from retailstar.operators.versions import latest_versions

    return latest_versions(_feeds(spark, source_dir).customers, "customer_id")


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product id: its latest version by created_at."""
    from retailstar.operators.versions import latest_versions

    return latest_versions(_feeds(spark, source_dir).products, "product_id")


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's revenue, rank and ABC class."""
    f = _feeds(spark, source_dir)
    return assortment.product_abc_classes(f.products, f.sales)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of products that customers often buy on the same day."""
    return assortment.products_bought_together(_feeds(spark, source_dir).sales)


def product_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each product sold and earned under each price and cost."""
    f = _feeds(spark, source_dir)
    return assortment.product_price_periods(f.products, f.sales)


# Integrity checks.

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL primary keys in the four raw feeds."""
    return checks.check_primary_keys(_raw_tables(_feeds(spark, source_dir)))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column of the raw feeds."""
    return checks.check_not_null(_raw_tables(_feeds(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales keys missing from their dimension."""
    f = _feeds(spark, source_dir)
    return checks.check_foreign_keys(f.sales, f.customers, f.products, f.stores)


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values too long or too large for the declared warehouse types."""
    return checks.check_domains(_raw_tables(_feeds(spark, source_dir)))


# Landing files.

def landing_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of every uploaded CSV file that passes validation in full."""
    return ld.landing_csv_load(_feeds(spark, source_dir).landing_lines)


def landing_csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploaded CSV files that fail validation, with where they fail."""
    return ld.landing_csv_rejects(_feeds(spark, source_dir).landing_lines)


def quarantined_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines set aside from the fact, with the reasons."""
    f = _feeds(spark, source_dir)
    return quarantine.quarantined_sales(f.sales, f.customers, f.stores, f.products)


# Fact building, loads and exports.

def build_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse sales fact: renamed date, line totals, profit, defaults."""
    from retailstar.operators.facts import build_sales_fact as build

    f = _feeds(spark, source_dir)
    return build(f.sales, f.products)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw sales row with a gapless ascending surrogate id."""
    return wh.surrogate_keys(_feeds(spark, source_dir).sales)


def denormalized_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with its customer, store and product attributes."""
    f = _feeds(spark, source_dir)
    return wh.denormalized_sales(f.sales, f.customers, f.stores, f.products)


def load_star(
    spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE, fmt: str = "parquet"
) -> DataFrame:
    """Replace the four warehouse tables from the feeds and report their row counts.

    ``fmt="csv"`` reads the feeds from CSV files in the export layout.
    """
    return wh.load_star(spark, _raw_tables(Feeds(spark, source_dir, fmt)), database)


def load_star_csv(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Export the feeds as CSV, load the warehouse from the files alone and
    report each table's control totals."""
    folder = scratch_path(spark, "csv-load")
    wh.export_star_csv(spark, _raw_tables(_feeds(spark, source_dir)), folder)
    return wh.load_star_csv(spark, _raw_tables(Feeds(spark, folder, "csv")), database)


def load_star_quarantine(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Load the rows that keep the declared constraints, set the others aside
    and report how many of each there are."""
    return quarantine.load_star_quarantine(spark, _raw_tables(_feeds(spark, source_dir)), database)


def load_star_strict(
    spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE, fmt: str = "parquet"
) -> DataFrame:
    """The nightly load after all integrity checks pass; raises otherwise."""
    return wh.load_star_strict(spark, _raw_tables(Feeds(spark, source_dir, fmt)), database)


def export_star_csv(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the four raw feeds as header-carrying CSV and report rows written."""
    dest = folder or warehouse_path(spark, "exports", "star_csv")
    return wh.export_star_csv(spark, _raw_tables(_feeds(spark, source_dir)), dest)


def write_fact_layout(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by sale month and sorted by date; read it back."""
    f = _feeds(spark, source_dir)
    dest = path or warehouse_path(spark, "sales_fact_by_month")
    return wh.fact_layout(spark, f.sales, f.products, dest)


def synthesize_sales(
    spark: SparkSession, source_dir: str, n: int = 10_000, seed: int = 0
) -> DataFrame:
    """Reproducible synthetic sales drawn from the current dimensions."""
    f = _feeds(spark, source_dir)
    return ge.synthesize_sales(spark, f.customers, f.stores, f.products, n=n, seed=seed)
