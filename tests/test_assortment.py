"""ABC classes and price periods of products, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from retailstar.plans.assortment import product_abc_classes, product_price_periods
from retailstar.schema import PRODUCTS_SCHEMA
from tests import fixtures as fx


def test_abc_classes(spark):
    products = fx.products(spark, [(i, "Kettle", "Home", "1.00") for i in (1, 2, 3, 4, 5, 5)])
    out = [tuple(r) for r in product_abc_classes(products, fx.sales(spark)).orderBy("revenue_rank").collect()]
    assert out == [
        (3, D("60.00"), 1, D("60.00"), "A"), (4, D("30.00"), 2, D("90.00"), "A"),
        (1, D("25.00"), 3, D("115.00"), "A"), (2, D("20.00"), 4, D("135.00"), "B"),
        (5, D("0.00"), 5, D("135.00"), "C")]
    assert {r.abc_class for r in product_abc_classes(products, fx.empty_sales(spark)).collect()} == {"C"}


def test_price_periods(spark):
    def version(product, cost, price, day, hour=0):
        created = dt.datetime(2023, 1, day, hour)
        return (product, "Kettle", "Home", "Brand", D(cost) if cost else None, D(price), created)

    products = spark.createDataFrame([
        version(1, "1.00", "5.00", 10), version(1, "2.00", "6.00", 20, 8), version(1, None, "9.00", 20, 7),
        version(2, None, "3.00", 5)], PRODUCTS_SCHEMA)
    sales = fx.sales(spark, [
        (1, 1, 1, 1, "2023-01-01", 1, "5.00"), (2, 1, 1, 1, "2023-01-19", 2, "5.00"),
        (3, 1, 1, 1, "2023-01-20", 3, "6.00"), (4, 1, 1, 1, "2023-03-01", -1, "6.00"),
        (5, 1, 99, 1, "2023-01-20", 1, "1.00"), (6, 1, None, 1, "2023-01-20", 1, "1.00")])
    out = [tuple(r) for r in product_price_periods(products, sales).orderBy("product_id", "valid_from").collect()]
    assert out == [
        (1, dt.date(2023, 1, 10), dt.date(2023, 1, 19), D("5.00"), D("1.00"), 3, D("15.00"), D("12.00")),
        (1, dt.date(2023, 1, 20), None, D("6.00"), D("2.00"), 2, D("12.00"), D("8.00")),
        (2, dt.date(2023, 1, 5), None, D("3.00"), None, 0, D("0.00"), None)]
