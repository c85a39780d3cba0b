"""Streaming jobs resume from their checkpoint without loss or duplicates."""

import datetime as dt
import os
from decimal import Decimal as D

from retailstar.streaming import jobs as sj
from tests import fixtures as fx
from tests.util import bag

BATCHES = [
    [(1, 1, 1, 1, "2023-01-10", 2, "10.00"), (2, 1, 2, 1, "2023-01-31", 1, "20.00")],
    [(3, 2, 3, 2, "2023-01-21", 8, "5.00"), (4, 1, 4, 9, "2023-02-01", 2, "15.00")],
    # A late line for January and a repeat of line 3.
    [(5, 3, 3, 3, "2023-01-15", 4, "5.00"), (3, 2, 3, 2, "2023-01-21", 8, "5.00")],
]


def _land(spark, landing, batch):
    fx.sales(spark, batch).write.mode("append").parquet(landing)


def _run(start):
    q = start()
    q.awaitTermination()
    q.stop()


def test_monthly_revenue_survives_restarts(spark, scratch):
    landing, result, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    for batch in BATCHES:
        _land(spark, landing, batch)
        _run(lambda: sj.start_monthly_revenue(sj.arriving_sales(spark, landing, 1), result, ck, True))
    assert bag(sj.read_result(spark, result).collect()) == bag([
        (dt.date(2023, 1, 1), D("140.00")), (dt.date(2023, 2, 1), D("30.00"))])


def test_daily_region_revenue_survives_restarts(spark, scratch):
    landing, result, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    stores = fx.stores(spark)
    for batch in BATCHES:
        _land(spark, landing, batch)
        _run(lambda: sj.start_daily_region_revenue(
            sj.arriving_sales(spark, landing), stores, result, ck, True))
    got = bag(sj.read_result(spark, result).select("region", "sale_date", "daily_sales").collect())
    assert got == bag([
        ("North", dt.date(2023, 1, 10), D("20.00")), ("North", dt.date(2023, 1, 31), D("20.00")),
        ("South", dt.date(2023, 1, 21), D("80.00")), ("Central", dt.date(2023, 1, 15), D("20.00")),
    ])


def test_fact_load_appends_each_line_once(spark, scratch):
    landing, target, ck = (os.path.join(scratch, x) for x in ("in", "fact", "ck"))
    products = fx.products(spark)
    for batch in BATCHES:
        _land(spark, landing, batch)
        _run(lambda: sj.start_fact_load(sj.arriving_sales(spark, landing), products, target, ck, True))
    _run(lambda: sj.start_fact_load(sj.arriving_sales(spark, landing), products, target, ck, True))
    fact = spark.read.parquet(target)
    assert fact.count() == 6
    profits = bag(fact.select("transaction_id", "profit").collect())
    assert profits == bag([(1, D("8.00")), (2, D("8.00")), (3, D("16.00")), (3, D("16.00")),
                           (4, D("12.00")), (5, D("8.00"))])


def test_command_line_stream_resumes(spark, scratch):
    from retailstar.streaming.__main__ import main

    landing, result, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    args = ["monthly_revenue", "--landing", landing, "--output", result, "--checkpoint", ck, "--once"]
    _land(spark, landing, BATCHES[0])
    assert main(args) == 0
    _land(spark, landing, BATCHES[1])
    assert main(args) == 0
    assert bag(sj.read_result(spark, result).collect()) == bag([
        (dt.date(2023, 1, 1), D("80.00")), (dt.date(2023, 2, 1), D("30.00"))])
