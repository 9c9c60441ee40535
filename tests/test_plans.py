"""Plan shape: filters reach the scan, fact-sized windows are partitioned, columns are pruned."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from salesflow import io
from salesflow.io import read_table
from salesflow.operators import baskets, quality, sales, segments
from salesflow.operators.ordering import global_neighbours, global_rank
from salesflow.plans.sales import load_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, folder):
    lines = load_lines(spark, folder)
    ranged = lines.where((F.col("order_date") >= F.lit(dt.datetime(2022, 1, 1)))
                         & (F.col("order_date") < F.lit(dt.datetime(2023, 1, 1))))
    plan = _plan(sales.daily_facts(ranged))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(sales.period_totals(sales.order_lines(read_table(spark, folder, "sales_orders"),
                                                       read_table(spark, folder, "order_details"))))
    assert "discount" not in plan and "ship_address" not in plan and "customer_id" not in plan


def test_global_windows_are_partitioned(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 97).alias("v"))
    out = global_neighbours(global_rank(df, "v", "rk", buckets=8), [F.col("id")], F.col("id"), "v", "p", "n",
                            buckets=8)
    plan = _plan(out)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    fact_windows = [w for w in windows if "rank(" in w or "row_number()" in w]
    assert fact_windows and all("[_bucket" in w for w in fact_windows)


def _exchanges(df) -> list[int]:
    """The number of partitions of each shuffle by keys."""
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", _plan(df))]


@pytest.fixture
def order_tables(spark, monkeypatch):
    """Made-up orders of 1000 lines, more than nine tasks hold."""
    monkeypatch.setattr(io.spread, "__kwdefaults__", {"rows_per_task": 100})
    monkeypatch.setattr(segments, "_DAYS_PER_TASK", 50)
    orders = spark.range(500).selectExpr("id as order_id", "timestamp_ntz '2024-01-01' + make_interval(0, 0, 0, cast(id as int)) as order_date")
    details = spark.range(1000).selectExpr("id div 2 as order_id", "id % 7 as product_id", "id % 5 as quantity", "cast(2 as decimal(10,2)) as unit_price",
                                           "cast(0 as decimal(3,2)) as discount")
    products = spark.range(7).selectExpr("id as product_id", "concat('p', id % 3) as product_name", "id % 2 as category_id")
    categories = spark.range(2).selectExpr("id as category_id", "concat('c', id) as category_name")
    return orders, details, products, categories


def test_duplicates_are_sought_in_tasks_of_the_same_size(order_tables):
    assert _exchanges(quality.duplicate_order_lines(order_tables[1])) == [10]


def test_lines_meet_their_orders_in_tasks_of_the_same_size(order_tables):
    assert _exchanges(sales.order_lines(*order_tables[:2])) == [10, 10]


def test_lines_are_not_sorted_to_find_their_products(order_tables, monkeypatch):
    few = sales.sales_lines(*order_tables).collect()
    monkeypatch.setattr(io.look_up, "__kwdefaults__", {"rows_per_task": 100})
    assert "BroadcastHashJoin [product_id" in _plan(sales.sales_lines(*order_tables))
    monkeypatch.setattr(io, "_BROADCAST_ROWS", 6)
    many = sales.sales_lines(*order_tables)
    assert "ShuffledHashJoin [product_id" in _plan(many) and _exchanges(many) == [10] * 4
    assert sorted(many.collect()) == sorted(few)


def test_names_are_summed_in_tasks_of_the_same_size(order_tables, spark):
    orders, details, _, categories = order_tables
    products = spark.range(7).selectExpr("id as product_id", "concat('p', id) as product_name", "id % 2 as category_id")
    orders = orders.selectExpr("order_id", "order_date + make_interval(0, 0, 0, cast(order_id as int)) as order_date")
    lines = sales.sales_lines(orders, details, products, categories)
    top = sales.top_product(lines)
    # Two lines of different products on every other day: 1000 sums a grain.
    assert _exchanges(top)[-1:] == [40] and _exchanges(sales.summaries(lines, ["MONTHLY"])).count(10) == 2
    assert top.where("period_type = 'DAILY'").count() == 500


def test_segment_summaries_are_summed_in_tasks_of_the_same_size(order_tables):
    orders, details, products, categories = order_tables
    assert 20 in _exchanges(segments.segment_summaries(sales.order_lines(orders, details), products, categories))


def test_companions_are_counted_in_tasks_of_the_same_size(order_tables):
    _, details, products, _ = order_tables
    found = baskets.companion_products(details, products)
    assert 10 in _exchanges(found) and found.count() == 7 * 2


def test_daily_sums_have_one_row_per_name(order_tables):
    facts = sales.daily_facts(sales.sales_lines(*order_tables))
    days = facts.groupBy("day", "kind").agg(F.count("name").alias("names"), F.sum("n_lines").alias("lines")).collect()
    assert {(r["kind"], r["names"], r["lines"]) for r in days} == {("category_name", 2, 2), ("product_name", 2, 2), ("category_name", 1, 2), ("product_name", 1, 2)}
