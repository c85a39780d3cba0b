"""Physical plans stay JVM-side, push filters down and avoid hot spots."""

from retailstar import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian_product(spark, small_dir):
    names = ["total_revenue", "monthly_growth", "category_rollup", "top_products_per_store",
             "cohort_retention", "frequent_buyers", "landing_csv_load", "denormalized_sales",
             "profit_margin_by_region", "target_vs_actual_by_month"]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.target_vs_actual(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01), LessThan(date,2023-02-01)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.total_revenue(spark, small_dir))
    assert "ReadSchema: struct<quantity:int,unit_price:decimal(12,2)>" in plan


def test_sales_are_aggregated_before_the_store_join(spark, small_dir):
    plan = _plan(jobs.average_order_value(spark, small_dir))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:], "the sales side should be pre-aggregated below the join"


SINGLE_SCAN = [
    "total_revenue", "monthly_growth", "yoy_growth", "kpi_summary", "running_revenue_by_region",
    "target_vs_actual_by_month", "growth_by_store", "profit_margin_by_region", "most_profitable_stores",
    "top_products_per_store", "category_rollup", "category_revenue_by_region", "frequent_buyers",
    "cohort_retention", "cohort_activity", "cohort_value", "check_foreign_keys", "denormalized_sales",
]


def test_each_analysis_reads_the_sales_feed_once(spark, small_dir):
    for name in SINGLE_SCAN:
        df = getattr(jobs, name)(spark, small_dir)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("sales_transactions.parquet") == 1, name
