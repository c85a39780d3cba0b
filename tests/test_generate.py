"""Synthetic sales: reproducible, uniform over the given ids, valid values."""

import datetime as dt

from pyspark.sql import functions as F

from retailstar.plans.generate import synthesize_sales
from retailstar.sources.feeds import Feeds


def _make(spark, folder, seed, n=3000):
    f = Feeds(spark, folder)
    return synthesize_sales(spark, f.customers, f.stores, f.products, n=n, seed=seed)


def test_same_seed_same_rows_whatever_the_partitioning(spark, odd_dir):
    first = sorted(_make(spark, odd_dir, 7).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(_make(spark, odd_dir, 7).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert first != sorted(_make(spark, odd_dir, 8).collect())


def test_values_follow_the_rules(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    out = _make(spark, odd_dir, 1)
    rows = out.collect()
    assert sorted(r.transaction_id for r in rows) == list(range(1, 3001))
    for r in rows:
        assert dt.date(2023, 1, 1) <= r.date <= dt.date(2024, 12, 31)
        top = 5 if r.date.month in (11, 12) else 3
        assert 1 <= r.quantity <= top
        assert r.total_amount == r.quantity * r.unit_price
    assert out.join(f.customers, "customer_id", "left_anti").count() == 0
    assert out.join(f.stores, "store_id", "left_anti").count() == 0
    priced = f.products.select("product_id", "unit_price")
    assert out.join(priced, ["product_id", "unit_price"], "left_anti").count() == 0


def test_draws_cover_every_store(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    out = _make(spark, odd_dir, 3, n=20000)
    n_stores = f.stores.select("store_id").distinct().count()
    counts = [r["count"] for r in out.groupBy("store_id").count().collect()]
    assert len(counts) == n_stores
    mean = 20000 / n_stores
    assert min(counts) > 0.6 * mean and max(counts) < 1.4 * mean
    assert out.agg(F.countDistinct("date")).first()[0] > 700


def test_dimension_generators_are_reproducible_and_in_domain(spark):
    from retailstar.plans import dimensions as dm

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(dm.generate_products(spark, 300, seed=5).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(dm.generate_products(spark.range(1).sparkSession, 300, seed=5).collect())
    assert a == b
    for r in a:
        assert r.category in dm.CATEGORIES
        assert r.brand in {f"Brand_{i}" for i in range(1, 21)}
        low, high = dm.PRICE_MULTIPLIERS.get(r.category, (1.0, 1.0))
        assert 5.00 * low - 0.01 <= float(r.unit_price) <= 200.00 * high + 0.01
        assert abs(float(r.unit_cost) - 0.6 * float(r.unit_price)) <= 0.01
    stores = dm.generate_stores(spark, 40, seed=1).collect()
    assert {s.region for s in stores} <= set(dm.REGIONS) and len({s.store_id for s in stores}) == 40
    custs = dm.generate_customers(spark, 1000, seed=2).collect()
    assert all(dt.date(2022, 1, 1) <= c.signup_date <= dt.date(2023, 1, 1) for c in custs)
    assert {c.city for c in custs} == set(dm.CITIES)


def test_generated_star_feeds_the_sales_generator(spark):
    from retailstar.plans import dimensions as dm
    from retailstar.schema import PRODUCTS_SCHEMA

    prods = dm.generate_products(spark, 50).withColumn("created_at", F.localtimestamp())
    prods = prods.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTS_SCHEMA])
    out = synthesize_sales(spark, dm.generate_customers(spark, 100), dm.generate_stores(spark, 5), prods, n=500)
    assert out.count() == 500
