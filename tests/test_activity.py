"""Distinct buyers, lifetimes, unusual days and joint purchases, worked out by hand or by brute force."""

import collections
import datetime as dt
import itertools

import pytest

from retailstar.plans import activity, assortment, revenue
from retailstar.sources.feeds import Feeds
from tests import fixtures as fx


def _sales(spark, rows):
    """Rows of (customer_id, product_id, date, quantity)."""
    return fx.sales(spark, [(i, c, p, 1, d, q, "10.00") for i, (c, p, d, q) in enumerate(rows)])


def test_buyers_of_any_period(spark, odd_dir):
    sales = Feeds(spark, odd_dir).sales
    daily = activity.daily_buyers(sales).persist()
    for first, last in (("2023-01-01", "2023-01-01"), ("2023-03-10", "2023-06-02"), ("1970-01-01", "2099-12-31"), ("2030-01-01", "2031-01-01")):
        exact = sales.where(f"date BETWEEN '{first}' AND '{last}'").selectExpr("count(DISTINCT customer_id)").first()[0]
        assert activity.buyers_between(daily, first, last) == exact


def test_rolling_buyers(spark):
    rows = [(5, 1, "2023-01-01", 1), (5, 1, "2023-01-07", 1), (99_999, 1, "2023-01-08", 1), (None, 1, "2023-02-20", 1)]
    out = activity.rolling_active_customers(activity.daily_buyers(_sales(spark, rows))).collect()
    assert [(str(r[0]), *r[1:]) for r in out] == [
        ("2023-01-01", 1, 1, 1, 1), ("2023-01-07", 1, 1, 1, 1), ("2023-01-08", 2, 2, 2, 2), ("2023-02-20", 0, 0, 2, 2)]


def test_survival(spark):
    # Lifetimes: 0 (stopped), 1 (stopped), 1 (active), 3 (stopped); one date is a clock error.
    rows = [(1, 1, "2023-05-01", 1), (2, 1, "2023-01-01", 1), (2, 1, "2023-02-10", 1), (3, 1, "2024-11-20", 1),
            (4, 1, "2024-01-01", 1), (4, 1, "2024-04-05", 1), (4, 1, "2099-12-31", 1), (None, 1, "2023-01-01", 1)]
    out = [tuple(r) for r in activity.buyer_survival(_sales(spark, rows)).orderBy("lifetime_month").collect()]
    assert out == [(0, 4, 1, 0, 0.75), (1, 3, 1, 1, 0.5), (2, 1, 0, 0, 0.5), (3, 1, 1, 0, 0.0)]
    assert activity.buyer_survival(fx.empty_sales(spark)).count() == 0


def test_unusual_days(spark):
    # Four weeks of ordinary days that differ a little, one peak and one day without sales.
    start = dt.date(2023, 5, 1)
    units = {start + dt.timedelta(i): 100 + 7 * (i % 7) + i % 3 for i in range(28)}
    units[dt.date(2023, 5, 10)] = 400
    del units[dt.date(2023, 5, 17)]
    rows = [(1, 1, str(d), n) for d, n in units.items()] + [(1, 1, "2024-01-01", 5)]
    out = {r.sale_date: r for r in revenue.unusual_sales_days(_sales(spark, rows)).collect()}
    assert len(out) == 28 and {d.day for d, r in out.items() if r.is_unusual} == {10, 17}
    assert out[dt.date(2023, 5, 17)].revenue == 0


def _brute_sets(sales):
    baskets = collections.defaultdict(set)
    for r in sales.collect():
        if r.customer_id not in (None, 1) and r.product_id is not None and r.quantity > 0:
            baskets[r.customer_id, r.date].add(r.product_id)
    found = collections.Counter()
    for basket in baskets.values():
        for size in range(1, len(basket) + 1):
            found.update(itertools.combinations(sorted(basket), size))
    return found, len(baskets)


@pytest.mark.parametrize("given", [True, False])
def test_products_bought_together(spark, small_dir, given):
    rows = [(c, p, "2023-01-01", 1) for c in (2, 3, 4) for p in (7, 8, 9)[: c - 1]] + [(5, 7, "2023-01-01", 1), (1, 8, "2023-01-01", 1)]
    rows += [(2, 9, "2023-01-01", -1), (3, 7, "2023-01-01", 2), (None, 7, "2023-01-01", 1), (6, 8, "2023-01-02", 1)]
    sales = _sales(spark, rows) if given else Feeds(spark, small_dir).sales
    found, n = _brute_sets(sales)
    least = max(2, 0.0001 * n)
    want = {s: c for s, c in found.items() if len(s) > 1 and c >= least}
    out = {tuple(r.products): r for r in assortment.products_bought_together(sales).collect()}
    assert {s: r.n_baskets for s, r in out.items()} == want and want
    for s, r in out.items():
        chance = 1.0
        for p in s:
            chance *= found[p,] / n
        assert r.support == pytest.approx(want[s] / n) and r.lift == pytest.approx(want[s] / n / chance)
