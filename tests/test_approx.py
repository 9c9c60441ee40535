"""Approximate monthly statistics stay inside their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

from salesflow.io import read_table
from salesflow.operators import sales as sales_ops
from salesflow.plans import sales


def test_heavy_hitters_bounds(spark, folder):
    got = {(r.period_start, r.product_name): r.est_quantity
           for r in sales.approx_top_products_monthly(spark, folder).collect()}
    lines = sales_ops.order_lines(read_table(spark, folder, "sales_orders"), read_table(spark, folder, "order_details"))
    names = read_table(spark, folder, "products").select("product_id", "product_name")
    q = defaultdict(int)
    total = defaultdict(int)
    for r in lines.join(names, "product_id").where("order_date IS NOT NULL").collect():
        m = r.order_date.date().replace(day=1)
        q[(m, r.product_name)] += r.quantity
        total[m] += r.quantity
    for (m, n), v in q.items():
        if v >= 0.01 * total[m]:
            assert (m, n) in got
    for (m, n), est in got.items():
        assert q[(m, n)] >= (0.01 - 0.002) * total[m]
        assert q[(m, n)] - 0.002 * total[m] <= est <= q[(m, n)]


def test_quantiles_and_buyers_bounds(spark, folder):
    lines = sales.load_order_lines(spark, folder).where("order_date IS NOT NULL").collect()
    by_month = defaultdict(list)
    for r in lines:
        by_month[r.order_date.date().replace(day=1)].append(float(r.line_revenue))
    for r in sales.approx_line_revenue_quantiles(spark, folder).collect():
        vals = by_month[r.period_start]
        n = len(vals)
        assert r.n_lines == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x < v for x in vals) <= p * n + 0.01 * n
            assert sum(x <= v for x in vals) >= p * n - 0.01 * n
    buyers = defaultdict(set)
    for r in read_table(spark, folder, "sales_orders").where("order_date IS NOT NULL").collect():
        if r.customer_id is not None:
            buyers[r.order_date.date().replace(day=1)].add(r.customer_id)
    for r in sales.approx_distinct_buyers_monthly(spark, folder).collect():
        exact = len(buyers[r.period_start])
        assert abs(r.est_buyers - exact) <= 0.02 * exact
