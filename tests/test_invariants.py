"""Cross-query invariants, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from tests.util import bag


def test_monthly_and_daily_revenue_sum_to_total(spark, odd_dir):
    total = jobs.total_revenue(spark, odd_dir).first()[0]
    monthly = jobs.monthly_revenue(spark, odd_dir).agg(F.sum("monthly_revenue")).first()[0]
    daily = jobs.daily_revenue(spark, odd_dir).agg(F.sum("revenue")).first()[0]
    assert total == monthly == daily


def test_running_totals_end_at_region_sums(spark, odd_dir):
    rows = jobs.running_revenue_by_region(spark, odd_dir).collect()
    last, sums = {}, {}
    for r in rows:
        sums[r.region] = sums.get(r.region, 0) + r.daily_sales
        if r.region not in last or r.sale_date > last[r.region][0]:
            last[r.region] = (r.sale_date, r.running_total_sales)
    assert {k: v[1] for k, v in last.items()} == sums


def test_rfm_tiles_differ_in_size_by_at_most_one(spark, odd_dir):
    from retailstar.plans.customers import rfm_scores
    from retailstar.sources.feeds import Feeds

    scores = rfm_scores(Feeds(spark, odd_dir).sales)
    for col in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in scores.groupBy(col).count().orderBy(col).collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("name", ["rfm_segments_all", "surrogate_keys", "category_rollup", "cohort_activity"])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, name):
    baseline = bag(getattr(jobs, name)(spark, odd_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = bag(getattr(jobs, name)(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert baseline == other
