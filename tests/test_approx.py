"""Approximate analyses stay within their stated error of the exact ones."""

from retailstar.plans import customers as cu
from retailstar.plans import revenue as rv
from retailstar.plans import stores as st
from retailstar.sources.feeds import Feeds


def test_active_customer_estimates(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    exact = {r.sale_month: r.active_customers for r in rv.monthly_active_customers(f.sales).collect()}
    est = {r.sale_month: r.est_active_customers for r in rv.approx_monthly_active_customers(f.sales).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_cohort_estimates(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    exact = {r.cohort: r for r in cu.cohort_retention(f.sales, f.customers).collect()}
    est = {r.cohort: r for r in cu.approx_cohort_retention(f.sales, f.customers).collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        a = est[k]
        assert a.cohort_size == e.cohort_size
        for p in range(3):
            ev, av = e[f"m{p}_customers"], a[f"est_m{p}_customers"]
            assert (ev is None) == (av is None)
            if ev is not None:
                assert abs(av - ev) <= 0.05 * ev
        if e.m1_retention_pct is not None:
            assert abs(a.est_m1_retention_pct - float(e.m1_retention_pct)) <= 0.1 * float(e.m1_retention_pct)


def test_quantiles_are_close_in_rank(spark, odd_dir):
    from retailstar.functions.money import line_cents

    f = Feeds(spark, odd_dir)
    got = {r.store_name: r for r in st.approx_order_value_quantiles(f.sales, f.stores).collect()}
    lines = f.sales.select("store_id", line_cents().alias("c")).join(
        f.stores.select("store_id", "store_name"), "store_id")
    by_store = {}
    for r in lines.collect():
        by_store.setdefault(r.store_name, []).append(r.c / 100)
    assert set(by_store) == set(got)
    for name, values in by_store.items():
        values.sort()
        n = len(values)
        assert got[name].n_orders == n
        for q, v in ((0.5, got[name].median_order_value), (0.9, got[name].p90_order_value)):
            positions = [i for i, x in enumerate(values, 1) if abs(x - v) < 1e-9]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1
