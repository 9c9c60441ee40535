"""SQL functions registered on a session."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow import sql_functions


def test_scalar_and_table_functions(spark):
    summ = spark.createDataFrame(
        [("MONTHLY", dt.date(2024, 1, 1), dt.date(2024, 2, 1), 5, Decimal("10.00"), Decimal("2.00"), "a", "b"),
         ("MONTHLY", dt.date(2024, 2, 1), dt.date(2024, 3, 1), 5, Decimal("10.00"), Decimal("2.00"), "a", "b"),
         ("DAILY", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 5, Decimal("10.00"), Decimal("2.00"), "a", "b")],
        "period_type string, period_start date, period_end date, total_quantity long, total_revenue decimal(18,2), "
        "avg_order_value decimal(10,2), top_selling_product string, top_selling_category string")
    summ.createOrReplaceTempView("sales_summaries")
    sql_functions.register(spark)
    r = spark.sql("SELECT is_valid_pesel('12345678903') a, is_valid_pesel('12345678901') b, "
                  "product_code('Tools', 'Acme', 1) c, product_code(NULL, 'Acme', 1) d").first()
    assert (r.a, r.b, r.c, r.d) == (True, False, "TOOACM0001", None)
    rows = spark.sql("SELECT * FROM sales_chart_data('MONTHLY', DATE'2024-01-01', DATE'2024-02-01')").collect()
    assert [x.period_start for x in rows] == [dt.date(2024, 1, 1)]


def test_chart_series_of_one_category(spark, folder):
    from salesflow.operators.summaries import sales_chart_data
    from salesflow.plans import reports, sales

    totals = sales.quarterly_summary(spark, folder)
    stored = reports.segment_summaries(spark, folder).where("period_type = 'QUARTERLY'").unionByName(totals, allowMissingColumns=True).cache()
    stored.createOrReplaceTempView("sales_summaries")
    sql_functions.register(spark)
    args = "'QUARTERLY', DATE '2022-01-01', DATE '2024-01-01'"
    for call, category in ((args, None), (f"{args}, 3", 3)):
        got = spark.sql(f"SELECT period_start, total_quantity FROM sales_chart_data({call})").collect()
        want = sales_chart_data(stored, "QUARTERLY", "2022-01-01", "2024-01-01", category).select("period_start", "total_quantity").collect()
        assert len(got) == 8 and sorted(got) == sorted(want)
    spark.catalog.dropTempView("sales_summaries")
