"""Small hand-built tables with known results: sales periods, stock depletion and catalogue rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesflow.functions.checks import is_valid_email, is_valid_pesel
from salesflow.operators import analysis, catalog, inventory, sales, summaries

D = Decimal


def _sales_tables(spark):
    cats = spark.createDataFrame([(1, "Tools"), (2, "Garden")], "category_id long, category_name string")
    prods = spark.createDataFrame([(1, "Hammer", 1), (2, "Rake", 2), (3, "Mystery", None), (4, "Hammer", 2)],
                                  "product_id long, product_name string, category_id long")
    orders = spark.createDataFrame([
        (10, dt.datetime(2024, 3, 30, 9, 0, 0)), (11, dt.datetime(2024, 3, 31, 23, 59, 59)),
        (12, dt.datetime(2024, 4, 1, 0, 0, 0)), (13, dt.datetime(2024, 4, 2, 12, 0, 0)),
        (14, dt.datetime(2024, 4, 3, 8, 0, 0))], "order_id long, order_date timestamp_ntz")
    details = spark.createDataFrame([
        (10, 1, D("10.00"), 2, D("0.10")), (10, 2, D("5.00"), 3, D("0")), (10, 4, D("12.00"), 2, D("0")),
        (11, 1, D("10.00"), 1, D("0")), (11, 2, D("5.01"), 1, D("0")), (12, 2, D("5.00"), 4, D("0")),
        (13, 3, D("7.00"), 9, D("0"))],
        "order_id long, product_id long, unit_price decimal(10,2), quantity long, discount decimal(3,2)")
    return sales.sales_lines(orders, details, prods, cats)


def test_period_summaries(spark):
    rows = {(r.period_type, str(r.period_start)): r for r in sales.summaries(_sales_tables(spark)).collect()}
    expect = {
        ("DAILY", "2024-03-30"): (7, D("59.00"), D("19.67"), "Hammer", "Garden"),
        ("DAILY", "2024-03-31"): (2, D("15.01"), D("7.51"), "Hammer", "Garden"),
        ("DAILY", "2024-04-01"): (4, D("20.00"), D("20.00"), "Rake", "Garden"),
        ("MONTHLY", "2024-03-01"): (9, D("74.01"), D("14.80"), "Hammer", "Garden"),
        ("MONTHLY", "2024-04-01"): (13, D("83.00"), D("41.50"), "Mystery", "Garden"),
        ("QUARTERLY", "2024-01-01"): (9, D("74.01"), D("14.80"), "Hammer", "Garden"),
        ("QUARTERLY", "2024-04-01"): (13, D("83.00"), D("41.50"), "Mystery", "Garden"),
        ("YEARLY", "2024-01-01"): (22, D("157.01"), D("22.43"), "Mystery", "Garden"),
    }
    assert set(rows) == set(expect)  # April 2 (uncategorised only) and April 3 (no lines) have no row
    for k, (q, rev, avg, prod, cat) in expect.items():
        r = rows[k]
        assert (r.total_quantity, r.total_revenue, r.avg_order_value, r.top_selling_product,
                r.top_selling_category) == (q, rev, avg, prod, cat), k


def test_backfill_skips_periods_of_the_last_day(spark):
    lines = _sales_tables(spark)
    fresh, _ = summaries.backfill_rows(lines, dt.date(2024, 3, 30), dt.date(2024, 4, 1))
    got = sorted((r.period_type, str(r.period_start)) for r in fresh.collect())
    assert got == [("DAILY", "2024-03-30"), ("DAILY", "2024-03-31"), ("DAILY", "2024-04-01"),
                   ("MONTHLY", "2024-03-01"), ("QUARTERLY", "2024-01-01"), ("YEARLY", "2024-01-01")]


def test_backfill_replaces_emptied_days(spark):
    lines = _sales_tables(spark)
    stale = sales.summaries(lines).unionByName(
        sales.summaries(lines, ["DAILY"]).where(F.col("period_start") == dt.date(2024, 3, 30))
        .withColumn("period_start", F.lit(dt.date(2024, 3, 29))).withColumn("period_end", F.lit(dt.date(2024, 3, 30))))
    after = summaries.backfill_summaries(lines, stale, dt.date(2024, 3, 29), dt.date(2024, 3, 31))
    days = sorted(str(r.period_start) for r in after.where("period_type = 'DAILY'").collect())
    assert days == ["2024-03-30", "2024-03-31", "2024-04-01"]


def test_sales_analysis_window_columns(spark):
    out = analysis.sales_analysis(_sales_tables(spark), dt.datetime(2024, 3, 30), dt.datetime(2024, 4, 1)).collect()
    by_time = sorted(out, key=lambda r: (r.order_date, r.product_name, r.category_name))
    assert [r.total_revenue for r in by_time] == [D("24.00"), D("20.00"), D("15.00"), D("10.00"), D("5.01"), D("20.00")]
    assert [r.revenue_rank for r in by_time] == [1, 2, 4, 5, 6, 2]
    assert by_time[0].prev_period_revenue is None and by_time[-1].next_period_revenue is None
    assert [r.prev_period_revenue for r in by_time[1:]] == [r.total_revenue for r in by_time[:-1]]


def test_stock_depletion(spark):
    inv_rows = spark.createDataFrame([(0, 1, 10)], "warehouse_id long, product_id long, quantity long")
    prods = spark.createDataFrame([(1, 5), (2, 0)], "product_id long, reorder_level long")
    events = spark.createDataFrame([(1, 1, 4), (2, 1, 1), (3, 1, 2), (4, 2, 3), (5, 2, 1)],
                                   "seq long, product_id long, quantity long")
    mv = inventory.stock_movements(events, inv_rows, 0)
    got = [(r.seq, r.balance, r.is_update) for r in mv.orderBy("seq").collect()]
    assert got == [(1, 6, True), (2, 5, True), (3, 3, True), (4, -3, False), (5, -4, True)]
    alerts = [r.seq for r in inventory.low_stock_alerts(mv, prods).orderBy("seq").collect()]
    assert alerts == [2, 3, 5]
    final = {(r.product_id): r.quantity for r in inventory.apply_inventory(events, inv_rows, 0).collect()}
    assert final == {1: 3, 2: -4}


def test_stock_balance_with_a_hot_product(spark):
    """One product carries most events; the bucketed running sum equals a plain cumulative sum."""
    n = 3000
    events = spark.createDataFrame([(i, 7 if i % 5 else i % 13, (i % 4) + 1) for i in range(1, n + 1)],
                                   "seq long, product_id long, quantity long")
    inv_rows = spark.createDataFrame([(0, 7, 100)], "warehouse_id long, product_id long, quantity long")
    got = {r.seq: r.balance for r in inventory.stock_movements(events, inv_rows, 0).collect()}
    running, expect = {}, {}
    for i in range(1, n + 1):
        p, q = (7 if i % 5 else i % 13), (i % 4) + 1
        running[p] = running.get(p, 100 if p == 7 else 0) - q
        expect[i] = running[p]
    assert got == expect


def test_pesel_and_email_rules(spark):
    # Made-up identity numbers and addresses for the test.
    df = spark.createDataFrame([("12345678903",), ("00000000000",), ("12345678901",), ("123",), ("1234567890a",),
                                (None,), (" 12345678903",)], "p string")
    assert [r.v for r in df.select(is_valid_pesel(F.col("p")).alias("v")).collect()] == \
        [True, True, False, False, False, None, False]
    em = spark.createDataFrame([("a.b@c.de",), ("A@B.CO",), ("a@b.c",), ("a b@c.de",), ("a@@c.de",), ("a@c.de\n",),
                                ("a@c.de\r",), ("",), ("ł@c.de",), (None,)], "e string")
    assert [r.v for r in em.select(is_valid_email(F.col("e")).alias("v")).collect()] == \
        [True, True, False, False, False, True, False, False, False, None]


def test_first_add_gets_code_and_second_id(spark):
    cats = spark.createDataFrame([(1, "Tools")], "category_id long, category_name string")
    sups = spark.createDataFrame([(1, "Acme"), (2, "Beta")], "supplier_id long, company_name string")
    adds = spark.createDataFrame([(1, None, "Hammer", 1, 1, D("9.99"), None, None),
                                  (2, None, "Saw", 1, 9, D("5.00"), None, None),
                                  (3, None, "Free", 1, 1, D("0.00"), None, None),
                                  (4, None, "Drill", 1, 2, D("30.00"), 5, 2)],
                                 "seq long, product_id long, product_name string, category_id long, supplier_id long, "
                                 "unit_price decimal(10,2), units_in_stock long, reorder_level long")
    out = {r.seq: r for r in catalog.add_products(adds, cats, sups, 0).collect()}
    assert (out[1].status, out[1].product_id, out[1].product_code) == ("ok", 2, "TOOACM0001")
    assert (out[2].status, out[2].product_id) == ("invalid", None)
    assert out[3].status == "invalid"
    assert (out[4].status, out[4].product_id, out[4].product_code) == ("ok", 4, "TOOBET0003")
    assert (out[1].units_in_stock, out[1].reorder_level) == (0, 0)


def test_old_images_follow_earlier_patches(spark):
    import json
    prods = spark.createDataFrame([(1, "A", D("1.00"), 5), (2, "B", D("2.00"), 6)],
                                  "product_id long, product_name string, unit_price decimal(10,2), units_in_stock long")
    # Product 1 is patched many times so it spans several seq ranges.
    rows = [(s, 1, f"n{s}" if s % 3 == 0 else None, D(s) if s % 4 == 0 else None, None, "ok") for s in range(1, 200)]
    rows += [(500, 2, "", None, 9, "ok"), (501, 2, None, None, None, "not_found")]
    ups = spark.createDataFrame(rows, "seq long, product_id long, product_name string, unit_price decimal(10,2), "
                                      "units_in_stock long, status string")
    got = {r.seq: (json.loads(r.old_image) if r.old_image else None)
           for r in catalog.old_images(prods, ups).collect()}
    name, price = "A", 1.0
    for s in range(1, 200):
        assert got[s] == {"product_id": 1, "product_name": name, "unit_price": price, "units_in_stock": 5}
        if s % 3 == 0:
            name = f"n{s}"
        if s % 4 == 0:
            price = float(s)
    assert got[500] == {"product_id": 2, "product_name": "B", "unit_price": 2.0, "units_in_stock": 6}
    assert got[501] is None
