"""Sales lines, period totals, top sellers and period summaries.

Every summary is built from one aggregate of the order lines per day and product name and per day and
category name: the fact table is read once and shuffled once, with map-side partial aggregation, and the
much smaller daily result is rolled up to months, quarters and years.  Sums and counts roll up exactly;
averages and winners are recomputed per period from the rolled-up sums, never averaged again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_revenue, mean_to_cents
from ..functions.periods import GRAINS, MONTHLY, period_end_of, with_periods
from ..io import cut_lineage, look_up, spread

KEY = ["period_type", "period_start"]
NAMES = ("category_name", "product_name")
SUMMARY_COLUMNS = ["period_type", "period_start", "period_end", "total_quantity", "total_revenue",
                   "avg_order_value", "top_selling_product", "top_selling_category"]


def order_lines(orders: DataFrame, details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order lines of known orders with their order date and line revenue (no product lookup), and the order's columns ``keep``."""
    o = orders.select("order_id", "order_date", *keep)
    d = details.select("order_id", "product_id", "quantity", "unit_price")
    rows = details.count()
    return spread(d, rows, "order_id").join(spread(o, rows, "order_id"), "order_id").withColumn("line_revenue", line_revenue(F.col("quantity"), F.col("unit_price")))


def sales_lines(orders: DataFrame, details: DataFrame, products: DataFrame, categories: DataFrame,
                keep: Sequence[str] = ()) -> DataFrame:
    """Order lines joined to their order date, product and category.

    Lines of unknown orders are dropped; unknown products and categories give nulls.  Revenue is
    quantity x the line's own price; discount and order status are ignored.  ``keep`` names further columns of the orders.
    """
    p = products.select("product_id", "product_name", "category_id")
    c = categories.select("category_id", "category_name")
    return (look_up(order_lines(orders, details, keep), details.count(), p, "product_id")
            .join(c, "category_id", "left")
            .select("order_id", "order_date", "product_id", "product_name", "category_id", "category_name",
                    "quantity", "unit_price", "line_revenue", *keep))


def daily_facts(lines: DataFrame, names: Sequence[str] = NAMES) -> DataFrame:
    """Line count, quantity and revenue of every day by each of the columns ``names``: one row per ``day``, ``kind`` and ``name``.

    ``kind`` is the column that ``name`` comes from, so the rows of one kind add up to the day's totals.  Without ``names``, one
    row per day.  Lines with no order date are left out.  Unknown products and uncategorised ones have a null ``name``; they still count.
    """
    kinds = [F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in names]
    by = [F.inline(F.array(*kinds))] if kinds else []
    return (lines.where(F.col("order_date").isNotNull())
            .select(F.to_date("order_date").alias("day"), "quantity", "line_revenue", *by)
            .groupBy("day", *(["kind", "name"] if kinds else []))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("line_revenue").alias("total_revenue")))


def _totals(facts: DataFrame, grains: Sequence[str]) -> DataFrame:
    return (with_periods(facts.select("day", "n_lines", "total_quantity", "total_revenue"), "day", grains)
            .groupBy(*KEY)
            .agg(F.sum("n_lines").alias("n_lines"),
                 F.sum("total_quantity").alias("total_quantity"),
                 F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue")))


def period_totals(lines: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Line count, quantity, revenue and mean line revenue for every period with a line."""
    t = _totals(daily_facts(lines, ()), grains)
    return t.select(
        "period_type", "period_start", period_end_of(F.col("period_type"), F.col("period_start")).alias("period_end"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "total_revenue",
        mean_to_cents(F.col("total_revenue"), F.col("n_lines")).alias("avg_order_value"))


def _top(facts: DataFrame, kind: str, out_col: str, grains: Sequence[str]) -> DataFrame:
    """Per period, the name of that kind with the largest summed quantity; ties go to the smallest name.

    ``facts`` are counted first, so they should be stored.  A name has at most one of them a day, so tasks that share out the
    names get about as many sums each.
    """
    named = facts.where((F.col("kind") == kind) & F.col("name").isNotNull()).select("day", "name", "total_quantity")
    per_name = (with_periods(spread(named, named.count() * len(grains), "name"), "day", grains)
                .groupBy(*KEY, "name").agg(F.sum("total_quantity").alias("q")))
    best = per_name.groupBy(*KEY).agg(F.min(F.struct((-F.col("q")).alias("nq"), F.col("name").alias("n"))).alias("b"))
    return best.select(*KEY, F.col("b.n").alias(out_col), (-F.col("b.nq")).cast("long").alias("top_quantity"))


def top_product(lines: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Best-selling product name by quantity per period (known products; same names merge)."""
    return _top(cut_lineage(daily_facts(lines, ["product_name"])), "product_name", "top_selling_product", grains)


def top_category(lines: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Best-selling category name by quantity per period, over categorised products only."""
    return _top(cut_lineage(daily_facts(lines, ["category_name"])), "category_name", "top_selling_category", grains)


def summaries_from_facts(facts: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Summary rows for every period of ``grains`` that has a line with a known category.

    Totals, top product and top category are three aggregates over the same facts; the facts are
    materialised once in the checkpoint folder so the order lines are read and joined a single time.
    """
    facts = cut_lineage(facts)
    totals = _totals(facts.where(F.col("kind") == "category_name"), grains)
    prod = _top(facts, "product_name", "top_selling_product", grains).drop("top_quantity")
    cat = _top(facts, "category_name", "top_selling_category", grains).drop("top_quantity")
    return (totals.join(cat, KEY).join(prod, KEY, "left")
            .select("period_type", "period_start",
                    period_end_of(F.col("period_type"), F.col("period_start")).alias("period_end"),
                    F.col("total_quantity").cast("long").alias("total_quantity"),
                    "total_revenue",
                    mean_to_cents(F.col("total_revenue"), F.col("n_lines")).alias("avg_order_value"),
                    "top_selling_product", "top_selling_category"))


def summaries(lines: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Per period: totals, mean line revenue, top product and top category (see summaries_from_facts)."""
    return summaries_from_facts(daily_facts(lines), grains)


def category_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Monthly line count, quantity and revenue per category name; uncategorised lines form the null group."""
    facts = daily_facts(lines, ["category_name"]).withColumnRenamed("name", "category_name")
    return (with_periods(facts, "day", [MONTHLY])
            .groupBy("period_start", "category_name")
            .agg(F.sum("n_lines").cast("long").alias("n_lines"),
                 F.sum("total_quantity").cast("long").alias("total_quantity"),
                 F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue")))
