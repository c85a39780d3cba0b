"""The sales fact against a brute-force build, and its partitioned layout
against the fact."""

import collections
import os
from decimal import Decimal as D
from retailstar.sources.feeds import Feeds

CENT = D("0.01")


def _brute_force(sales, products):
    costs = collections.defaultdict(list)
    for p in products:
        costs[p.product_id].append(p.unit_cost)
    out = collections.Counter()
    for s in sales:
        total = (s.quantity * s.unit_price).quantize(CENT)
        matches = costs.get(s.product_id) if s.product_id is not None else None
        for cost in matches or [None]:
            profit = None if cost is None else (total - s.quantity * cost).quantize(CENT)
            out[(s.transaction_id, s.customer_id, s.product_id, s.store_id, s.date, s.quantity,
                 s.unit_price, total, profit, D("0.00"), None)] += 1
    return out


def test_partitions_grow_with_the_input(spark, odd_dir):
    from retailstar.session import partitions_for

    sales = Feeds(spark, odd_dir).sales
    assert partitions_for(sales) == 8
    assert partitions_for(sales, 1000) > partitions_for(sales, 10_000) > 8
