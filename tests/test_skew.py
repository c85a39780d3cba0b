"""Row-level joins of the fact with a large dimension stay eligible for
adaptive skew splitting, so a hot key (the walk-in guest) is spread over
several tasks instead of one."""

import re

import pytest

from retailstar.plans import quarantine
from retailstar.sources.feeds import Feeds
from tests import fixtures as fx

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture()
def skewed(spark):
    """Settings under which nothing is broadcast and small skew counts."""
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_quarantine_splits_hot_keys_too(spark, odd_dir, skewed):
    f = Feeds(spark, odd_dir)
    # Dealt out, as the feed here is one split and Spark divides a partition by splits.
    df = quarantine.quarantined_sales(f.sales.repartition(8), f.customers, f.stores, f.products)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"SortMergeJoin\(skew=true\) \[customer_id", final), final


def test_quarantine_never_sorts_sales_to_look_up_known_keys(spark):
    customers = spark.range(20_000).selectExpr("id customer_id")
    sales = fx.sales(spark, [(1, 1, 1, 1, "2023-01-10", 1, "10.00"), (2, 30_000, 1, 1, "2023-01-10", 1, "10.00")])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # less than the customers' ids need
    try:
        df = quarantine.judged_sales(sales, customers, fx.stores(spark), fx.products(spark))
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert {r.transaction_id: r.reasons for r in df.collect()} == {1: "", 2: "orphan_customer"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
