"""Small hand-made feeds whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from retailstar.schema import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA, STORES_SCHEMA

T0 = dt.datetime(2023, 6, 1, 12, 0, 0)


def stores(spark, rows=None):
    rows = rows if rows is not None else [(1, "Alder", "North"), (2, "Birch", "South"), (3, "Cedar", "Central")]
    return spark.createDataFrame(
        [(i, name, "Town", region, "Manager", T0) for i, name, region in rows], STORES_SCHEMA
    )


def products(spark, rows=None):
    rows = rows if rows is not None else [
        (1, "Kettle", "Home", "6.00"), (2, "Kettle", "Home", "12.00"),
        (3, "Atlas", "Books", "3.00"), (4, "Kite", None, "9.00"),
    ]
    return spark.createDataFrame(
        [(i, name, cat, "Brand", D(cost) if cost is not None else None, D("99.00"), T0)
         for i, name, cat, cost in rows],
        PRODUCTS_SCHEMA,
    )


def customers(spark, rows=None):
    rows = rows if rows is not None else [
        (1, "2023-01-05"), (2, "2023-01-20"), (3, "2022-12-10"), (4, "2023-01-25"), (5, "2022-06-01"),
    ]
    return spark.createDataFrame(
        [(i, f"First{i}", f"Last{i}", None, "Town", dt.date.fromisoformat(d) if d else None, T0)
         for i, d in rows],
        CUSTOMERS_SCHEMA,
    )


def sales(spark, rows=None):
    """Rows of (transaction_id, customer_id, product_id, store_id, date, quantity, unit_price)."""
    rows = rows if rows is not None else [
        (1, 1, 1, 1, "2023-01-10", 2, "10.00"),
        (2, 1, 2, 1, "2023-01-31", 1, "20.00"),
        (3, 2, 3, 2, "2023-01-21", 8, "5.00"),
        (4, 1, 4, 1, "2023-02-01", 2, "15.00"),
        (5, 3, 3, 3, "2023-01-15", 4, "5.00"),
        (6, 3, 1, 2, "2023-04-02", 1, "5.00"),
    ]
    return spark.createDataFrame(
        [(t, c, p, s, dt.date.fromisoformat(d), q, D(price), None, None, None, T0)
         for t, c, p, s, d, q, price in rows],
        SALES_SCHEMA,
    )


def empty_sales(spark):
    return spark.createDataFrame([], SALES_SCHEMA)
