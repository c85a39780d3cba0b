"""The monthly fact: corrections, untouched months, killed refreshes and reads by key."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retailstar.schema import SALES_SCHEMA
from retailstar.sources import monthly
from tests import fixtures as fx


def _sales(spark, rows):
    """Rows of (transaction_id, date, quantity, arrival day)."""
    made = fx.sales(spark, [(t, 1, 1, 1, d, q, "10.00") for t, d, q, _ in rows]).collect()
    late = [{**r.asDict(), "created_at": dt.datetime(2023, 6, a)} for r, (*_, a) in zip(made, rows, strict=True)]
    return spark.createDataFrame(late, SALES_SCHEMA)


def _fact(spark, path):
    return sorted((r.transaction_id, str(r.sale_date), r.quantity, str(r.profit)) for r in monthly.read_fact(spark, path).collect())


def _files(path):
    return {f for top, _, names in os.walk(f"{path}/months") for f in names if f.endswith(".parquet")}


def test_merging_rewrites_changed_months_only(spark, scratch):
    products = fx.products(spark)
    path = f"{scratch}/fact"
    first = _sales(spark, [(1, "2023-01-10", 1, 1), (1, "2023-01-10", 1, 1), (2, "2023-02-01", 2, 1), (3, "2023-03-05", 3, 1)])
    assert monthly.merge_sales(first, products, path) == ["2023-01-01", "2023-02-01", "2023-03-01"]
    files = _files(path)
    # A line that moves to another month, a new one, a late old version and a re-sent line.
    second = _sales(spark, [(2, "2023-01-02", 5, 2), (4, "2023-01-31", 1, 2), (3, "2023-04-01", 9, 1), (1, "2023-01-10", 1, 1)])
    later = _sales(spark, [(3, "2023-03-05", 3, 1)])
    assert monthly.merge_sales(later, products, path) == []
    assert monthly.merge_sales(second.where("transaction_id <> 3"), products, path) == ["2023-01-01"]
    want = [(1, "2023-01-10", 1, "4.00"), (2, "2023-01-02", 5, "20.00"), (3, "2023-03-05", 3, "12.00"), (4, "2023-01-31", 1, "4.00")]
    assert _fact(spark, path) == want
    assert monthly.merge_sales(second.where("transaction_id <> 3"), products, path) == []
    assert files < _files(path)  # the old files are all still as they were


def test_months_that_only_gain_rows_keep_their_files(spark, scratch, monkeypatch):
    products, path = fx.products(spark), f"{scratch}/fact"

    def read():
        names = monthly.read_fact(spark, path).select(F.input_file_name().alias("f")).distinct().collect()
        return {r.f.rsplit("/", 1)[1] for r in names}

    monthly.merge_sales(_sales(spark, [(1, "2023-01-10", 1, 1)]), products, path)
    first = read()
    assert monthly.merge_sales(_sales(spark, [(2, "2023-01-11", 1, 2)]), products, path) == ["2023-01-01"]
    assert first < read()
    # A month in too many folders is copied into one, beside the new rows.
    monkeypatch.setattr(monthly, "MONTH_FOLDERS", 2)
    monthly.merge_sales(_sales(spark, [(3, "2023-01-12", 1, 3)]), products, path)
    assert not first & read()
    assert len(monthly._months(spark, path)[1]["2023-01-01"]) == 2
    assert [t for t, *_ in _fact(spark, path)] == [1, 2, 3]
