"""Column names and types of the jobs that have no reference statement."""

import os

import pytest

from retailstar import jobs

EXPECTED = {
    "approx_monthly_active_customers": "struct<sale_month:date,est_active_customers:double>",
    "approx_cohort_retention": (
        "struct<cohort:date,cohort_size:bigint,est_m0_customers:double,est_m1_customers:double,"
        "est_m2_customers:double,est_m1_retention_pct:double>"
    ),
    "approx_order_value_quantiles": (
        "struct<store_name:string,n_orders:bigint,median_order_value:double,p90_order_value:double>"
    ),
    "synthesize_sales": (
        "struct<transaction_id:bigint,customer_id:bigint,product_id:bigint,store_id:bigint,date:date,"
        "quantity:int,unit_price:decimal(12,2),total_amount:decimal(12,2)>"
    ),
    "build_sales_fact": (
        "struct<transaction_id:bigint,customer_id:bigint,product_id:bigint,store_id:bigint,sale_date:date,"
        "quantity:int,unit_price:decimal(12,2),total_amount:decimal(12,2),profit:decimal(12,2),"
        "discount_amount:decimal(10,2),promotion_id:bigint,created_at:timestamp_ntz>"
    ),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_schema(spark, small_dir, name):
    assert getattr(jobs, name)(spark, small_dir).schema.simpleString() == EXPECTED[name]


def test_layout_schema(spark, small_dir, scratch):
    df = jobs.write_fact_layout(spark, small_dir, os.path.join(scratch, "layout"))
    assert df.schema.simpleString() == (
        "struct<sale_month:date,transaction_id:bigint,customer_id:bigint,product_id:bigint,"
        "store_id:bigint,sale_date:date,quantity:int,unit_price:decimal(12,2),total_amount:decimal(12,2),"
        "profit:decimal(12,2),discount_amount:decimal(10,2),promotion_id:bigint,created_at:timestamp_ntz>"
    )
