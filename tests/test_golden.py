"""Hand-worked results of the analyses on a six-sale star."""

import datetime as dt
from decimal import Decimal as D

import pytest

from retailstar.plans import customers as cu
from retailstar.plans import products as pr
from retailstar.plans import revenue as rv
from retailstar.plans import stores as st
from tests import fixtures as fx
from tests.util import rows


@pytest.fixture(scope="module")
def star(spark):
    return {
        "sales": fx.sales(spark),
        "stores": fx.stores(spark),
        "products": fx.products(spark),
        "customers": fx.customers(spark),
    }


def m(y, mo):
    return dt.date(y, mo, 1)


def test_total_revenue(star):
    assert rows(rv.total_revenue(star["sales"])) == [(D("135"),)]


def test_monthly_growth(star):
    assert rows(rv.monthly_growth(star["sales"])) == [
        (m(2023, 1), D("100"), None, None),
        (m(2023, 2), D("30"), D("100"), D("-0.7")),
        (m(2023, 4), D("5"), D("30"), D("-0.83")),
    ]


def test_running_revenue_by_region(star):
    out = rows(st.running_revenue_by_region(star["sales"], star["stores"]))
    running = {}
    for _, region, _, total in out:
        running.setdefault(region, []).append(total)
    assert running == {
        "Central": [D("20")],
        "North": [D("20"), D("40"), D("70")],
        "South": [D("40"), D("45")],
    }


def test_top_products(star):
    assert rows(pr.top_products_by_quantity(star["sales"], star["products"])) == [
        ("Atlas", 12), ("Kettle", 4), ("Kite", 2)]
    assert rows(pr.top_products_by_revenue(star["sales"], star["products"])) == [
        ("Atlas", D("60")), ("Kettle", D("45")), ("Kite", D("30"))]


def test_top_products_per_store(star):
    assert rows(pr.top_products_per_store(star["sales"], star["stores"], star["products"])) == [
        ("Alder", "Kettle", D("40")), ("Alder", "Kite", D("30")),
        ("Birch", "Atlas", D("40")), ("Birch", "Kettle", D("5")),
        ("Cedar", "Atlas", D("20")),
    ]


def test_category_rollup(star):
    assert rows(pr.category_rollup(star["sales"], star["products"], star["stores"])) == [
        ("Books", "Birch", 8, D("40")), ("Books", "Cedar", 4, D("20")),
        ("Books", "ALL STORES", 12, D("60")),
        ("Home", "Alder", 3, D("40")), ("Home", "Birch", 1, D("5")),
        ("Home", "ALL STORES", 4, D("45")),
        ("ALL CATEGORIES", "Alder", 2, D("30")), ("ALL CATEGORIES", "ALL STORES", 2, D("30")),
        ("ALL CATEGORIES", "ALL STORES", 18, D("135")),
    ]


def test_monthly_revenue_by_region(star):
    assert rows(st.monthly_revenue_by_region(star["sales"], star["stores"])) == [
        (m(2023, 1), "Central", D("20")), (m(2023, 1), "North", D("40")),
        (m(2023, 1), "South", D("40")), (m(2023, 2), "North", D("30")),
        (m(2023, 4), "South", D("5")),
    ]


def test_average_order_value(star):
    assert rows(st.average_order_value(star["sales"], star["stores"])) == [
        ("Alder", D("23.33")), ("Birch", D("22.5")), ("Cedar", D("20"))]


def test_frequent_buyers(star):
    assert rows(cu.frequent_buyers(star["sales"], star["customers"])) == [
        (1, "First1", "Last1", 3, D("70"))]


def test_cohort_retention(star):
    assert rows(cu.cohort_retention(star["sales"], star["customers"])) == [
        (m(2022, 12), 1, None, 1, None, None),
        (m(2023, 1), 3, 2, 1, None, D("50")),
    ]


def test_rfm_segments(star):
    out = cu.rfm_segments_all(star["sales"], star["customers"], as_of="2023-05-01")
    got = sorted(
        (r.customer_id, r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.segment)
        for r in out.collect()
    )
    assert [tuple(x.normalize() if isinstance(x, D) else x for x in g) for g in got] == [
        (1, 89, 3, D("70"), 2, 3, 3, "At Risk"),
        (2, 100, 1, D("40"), 1, 1, 2, "Others"),
        (3, 29, 2, D("25"), 3, 2, 1, "Others"),
    ]


def test_target_vs_actual(star):
    targets = (("East", 10), ("North", 50), ("South", 32))
    assert rows(st.target_vs_actual(star["sales"], star["stores"], targets)) == [
        ("East", 10, D("0"), D("-10"), D("0")),
        ("North", 50, D("40"), D("-10"), D("80")),
        ("South", 32, D("40"), D("8"), D("125")),
    ]


def test_without_sales(spark, star):
    empty = fx.empty_sales(spark)
    assert rows(rv.total_revenue(empty)) == [(None,)]
    assert rows(pr.category_rollup(empty, star["products"], star["stores"])) == [
        ("ALL CATEGORIES", "ALL STORES", None, None)]
    assert rows(st.target_vs_actual(empty, star["stores"])) == [
        ("East", 60000, D("0"), D("-60000"), D("0")),
        ("North", 50000, D("0"), D("-50000"), D("0")),
        ("South", 45000, D("0"), D("-45000"), D("0")),
        ("West", 55000, D("0"), D("-55000"), D("0")),
    ]
    assert rows(rv.monthly_revenue(empty)) == []
    assert rows(st.average_order_value(empty, star["stores"])) == []


def test_unknown_product_keeps_revenue_but_not_joins(spark, star):
    sales = fx.sales(spark, [(1, 1, 99, 1, "2023-01-10", 2, "10.00")])
    assert rows(rv.total_revenue(sales)) == [(D("20"),)]
    assert rows(pr.top_products_by_quantity(sales, star["products"])) == []
    profit = rows(pr.sales_profit(sales, star["products"]))
    assert profit == [(1, 99, 2, D("10"), None, D("20"), None)]


def test_growth_after_zero_month_is_null(spark):
    sales = fx.sales(spark, [
        (1, 1, 1, 1, "2023-01-10", 0, "10.00"),
        (2, 1, 1, 1, "2023-02-10", 1, "10.00"),
    ])
    assert [r[3] for r in rows(rv.monthly_growth(sales))] == [None, None]


def test_growth_rounds_half_away_from_zero(spark):
    up = fx.sales(spark, [(1, 1, 1, 1, "2023-01-10", 1, "8.00"), (2, 1, 1, 1, "2023-02-10", 1, "9.00")])
    down = fx.sales(spark, [(1, 1, 1, 1, "2023-01-10", 1, "8.00"), (2, 1, 1, 1, "2023-02-10", 1, "7.00")])
    assert rows(rv.monthly_growth(up))[1][3] == D("0.13")
    assert rows(rv.monthly_growth(down))[1][3] == D("-0.13")


def test_top_three_with_ties_returns_four(spark):
    revenues = ["9.00", "8.00", "7.00", "7.00", "6.00"]
    sales = fx.sales(spark, [(i, 1, i, 1, "2023-01-10", 1, p) for i, p in enumerate(revenues, 1)])
    prods = fx.products(spark, [(i, f"P{i}", "Home", "1.00") for i in range(1, 6)])
    assert len(rows(pr.top_products_per_store(sales, fx.stores(spark), prods))) == 4


def test_average_of_many_small_lines_rounds_exactly(spark):
    lines = [(1, 1, 1, 1, "2023-01-10", 1, "100.00")] + [
        (i, 1, 1, 1, "2023-01-10", 1, "0.00") for i in range(2, 20002)]
    sales = fx.sales(spark, lines)
    assert rows(st.average_order_value(sales, fx.stores(spark))) == [("Alder", D("0"))]


def test_retention_can_exceed_one_hundred(spark):
    custs = fx.customers(spark, [(1, "2023-01-05"), (2, "2023-01-06"), (3, "2023-01-07")])
    sales = fx.sales(spark, [
        (1, 1, 1, 1, "2023-01-10", 1, "1.00"),
        (2, 2, 1, 1, "2023-02-10", 1, "1.00"),
        (3, 3, 1, 1, "2023-02-11", 1, "1.00"),
    ])
    assert rows(cu.cohort_retention(sales, custs))[0][-1] == D("200")


def test_cohort_with_only_a_late_sale_appears(spark):
    custs = fx.customers(spark, [(1, "2023-01-05")])
    sales = fx.sales(spark, [(1, 1, 1, 1, "2023-06-10", 1, "1.00")])
    assert rows(cu.cohort_retention(sales, custs)) == [(m(2023, 1), 1, None, None, None, None)]


def test_equal_frequencies_tile_by_customer_id(spark):
    sales = fx.sales(spark, [(i, i, 1, 1, "2023-01-10", 1, f"{i}.00") for i in range(1, 8)])
    scores = cu.rfm_scores(sales).select("customer_id", "f_score").orderBy("customer_id")
    assert [r.f_score for r in scores.collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_segment_counts_over_all_score_triples(spark):
    from pyspark.sql import functions as F

    grid = spark.range(125).select(
        (F.col("id") % 5 + 1).alias("r"), (F.col("id") / 5 % 5 + 1).cast("int").alias("f"),
        (F.col("id") / 25 + 1).cast("int").alias("m"),
    )
    labelled = grid.select(cu.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    counts = {r.s: r["count"] for r in labelled.groupBy("s").count().collect()}
    assert counts == {"Champion": 8, "Loyal": 19, "New": 8, "At Risk": 18, "Others": 72}


def test_promotion_summary(spark):
    from retailstar.schema import SALES_SCHEMA

    t = fx.T0
    lines = [
        (1, 1, 1, 1, dt.date(2023, 1, 10), 2, D("10.00"), None, D("1.50"), 7, t),
        (2, 1, 1, 1, dt.date(2023, 1, 11), 1, D("5.00"), None, None, None, t),
        (3, 1, 1, 1, dt.date(2023, 1, 12), 3, D("1.00"), None, D("0.00"), None, t),
        (4, 1, 1, 1, dt.date(2023, 2, 1), -1, D("4.00"), None, None, 9, t),
    ]
    sales = spark.createDataFrame(lines, SALES_SCHEMA)
    assert rows(rv.promotion_summary_by_month(sales)) == [
        (m(2023, 1), False, 2, 4, D("8"), D("0")),
        (m(2023, 1), True, 1, 2, D("20"), D("1.5")),
        (m(2023, 2), True, 1, -1, D("-4"), D("0")),
    ]
