"""Rejected sales lines and buyer movements, worked out by hand."""

import collections
import datetime as dt
from decimal import Decimal as D
from retailstar.plans.customers import buyer_movements_by_month
from retailstar.plans.quarantine import judged_sales
from tests import fixtures as fx


def test_reasons(spark):
    sales = fx.sales(spark, [
        (1, 1, 1, 1, "2023-01-10", 2, "10.00"), (1, 1, 1, 1, "2023-01-10", 3, "10.00"),
        (2, None, 99, 1, "2022-12-31", 1, "1.00"), (3, 1, 1, 1, "2024-12-31", 1, "100000000.00"),
        (3, 1, 1, 1, "2024-12-31", 1, "99999999.99"), (4, 77, None, 88, "2023-05-01", 1, "1.00"),
    ])
    out = judged_sales(sales, fx.customers(spark), fx.stores(spark), fx.products(spark)).collect()
    assert sorted((r.transaction_id, r.quantity, r.reasons) for r in out) == [
        (1, 2, "repeated_id"), (1, 3, ""), (2, 1, "null_customer,orphan_product,bad_date"),
        (3, 1, ""), (3, 1, "too_large"), (4, 1, "null_product,orphan_customer,orphan_store")]


def test_buyer_movements(spark):
    sales = fx.sales(spark, [
        (1, 1, 1, 1, "2023-01-10", 1, "10.00"), (2, 2, 1, 1, "2023-01-11", 1, "5.00"),
        (3, 1, 1, 1, "2023-02-01", 2, "4.00"), (4, 3, 1, 1, "2023-02-02", 1, "1.00"),
        (5, 2, 1, 1, "2023-04-02", -1, "5.00"), (6, None, 1, 1, "2023-05-02", 1, "5.00"),
    ])
    z = D("0.00")
    assert [tuple(r) for r in buyer_movements_by_month(sales).collect()] == [
        (dt.date(2023, 1, 1), 2, 0, 0, 0, D("15.00"), z, z),
        (dt.date(2023, 2, 1), 1, 1, 0, 1, D("1.00"), D("8.00"), z),
        (dt.date(2023, 4, 1), 0, 0, 1, 0, z, z, D("-5.00"))]
