"""Revenue analysis: ranked product groups, neighbouring periods and approximate monthly statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_revenue
from ..functions.periods import DAILY, MONTHLY, period_start
from ..io import cut_lineage
from .ordering import global_neighbours, global_rank
from .sales import period_totals


def timestamp_key(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a zone-free timestamp, as a double (monotone, no time-zone shift)."""
    return (F.unix_date(F.to_date(ts)).cast("double") * 86400.0
            + F.hour(ts) * 3600.0 + F.minute(ts) * 60.0
            + F.date_part(F.lit("SECOND"), ts).cast("double"))


def sales_analysis(lines: DataFrame, start, end) -> DataFrame:
    """Revenue per (product_name, category_name, order_date) between ``start`` and ``end`` inclusive.

    Adds ``revenue_rank`` (rank by revenue, ties share a rank) and the revenue of the previous and next
    group in (order_date, product_name, category_name) order, across all products.  Uncategorised
    products are left out.  Rows come by revenue, largest first.
    """
    groups = (lines.where(F.col("order_date").between(F.lit(start), F.lit(end))
                          & F.col("category_name").isNotNull())
              .groupBy("product_name", "category_name", "order_date")
              .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                   F.sum("line_revenue").cast("decimal(18,2)").alias("total_revenue"),
                   F.avg(F.col("unit_price").cast("double")).alias("avg_price")))
    # The groups are read three times (two sets of range bounds and the result): materialise them once.
    ranked = global_rank(cut_lineage(groups), "total_revenue", "revenue_rank")
    order = [F.col("order_date"), F.col("product_name"), F.col("category_name")]
    out = global_neighbours(cut_lineage(ranked), order, timestamp_key(F.col("order_date")), "total_revenue",
                            "prev_period_revenue", "next_period_revenue")
    return (out.select("product_name", "category_name", "order_date", "total_quantity", "total_revenue",
                       "avg_price", "revenue_rank", "prev_period_revenue", "next_period_revenue")
            .orderBy(F.desc("total_revenue"), *order))


def revenue_rank(lines: DataFrame) -> DataFrame:
    """All-time quantity and revenue per (product_name, category_name), ranked by revenue."""
    pairs = (lines.where(F.col("category_name").isNotNull())
             .groupBy("product_name", "category_name")
             .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                  F.sum("line_revenue").cast("decimal(18,2)").alias("total_revenue")))
    return global_rank(cut_lineage(pairs), "total_revenue", "revenue_rank")


def adjacent_revenue(lines: DataFrame) -> DataFrame:
    """Each sales day's revenue with the revenue of the previous and next day that has sales."""
    days = cut_lineage(period_totals(lines, [DAILY]).select("period_start", "total_revenue"))
    return global_neighbours(days, [F.col("period_start")], F.unix_date("period_start"), "total_revenue",
                             "prev_revenue", "next_revenue")


def top_products_monthly(lines: DataFrame, phi: float = 0.01) -> DataFrame:
    """Monthly heavy hitters: product names holding at least ``phi`` of the month's quantity.

    Quantities per (month, name) are summed exactly with a partially aggregated shuffle whose size is
    the number of distinct (month, name) pairs, so the estimate has no error: every name at or above
    the threshold is returned with its true quantity.
    """
    known = lines.where(F.col("product_name").isNotNull() & F.col("order_date").isNotNull())
    month = period_start(F.to_date("order_date"), MONTHLY)
    per_name = known.groupBy(month.alias("period_start"), "product_name").agg(F.sum("quantity").alias("name_qty"))
    per_month = per_name.groupBy("period_start").agg(F.sum("name_qty").alias("month_qty"))
    return (per_name.join(per_month, "period_start")
            .where(F.col("name_qty") >= F.lit(phi) * F.col("month_qty"))
            .select("period_start", "product_name", F.col("name_qty").cast("long").alias("est_quantity")))


def line_revenue_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly median and 90th percentile of line revenue (approximate, rank error about 1/accuracy)."""
    month = period_start(F.to_date("order_date"), MONTHLY)
    q = F.percentile_approx(F.col("line_revenue").cast("double"), [0.5, 0.9], accuracy)
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(month.alias("period_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
            .select("period_start", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distinct_buyers_monthly(orders: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Orders per month and an estimate of distinct customer ids.

    Uses mergeable HLL sketches (``hll_sketch_agg``) with 2^16 buckets: relative standard error about
    0.4%, exact while a month's count is small.  Sketches are partially aggregated per task, so a
    customer with many orders costs nothing extra.
    """
    month = period_start(F.to_date("order_date"), MONTHLY)
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month.alias("period_start"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("est_buyers")))


def customer_monthly_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per month and customer: orders, lines, quantity and revenue (orders with a customer and a date).

    Lines are first summed per order (partial aggregation on the largest table), so the join with the
    orders and the final grouping see one row per order; a customer with a large share of orders is
    pre-aggregated within each task before its rows are shuffled.
    """
    per_order = (details.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("q"),
                      F.sum(line_revenue_col()).alias("rev")))
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", period_start(F.to_date("order_date"), MONTHLY).alias("period_start"))
    return (o.join(per_order, "order_id", "left")
            .groupBy("period_start", "customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                 F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("total_quantity"),
                 F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue")))


def customer_retention(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Per month of customers' first orders and month since: how many of them order again, and what they spend.

    Orders are summed per customer and month before the cohorts are found, so a customer with a large
    share of the orders has one row a month.
    """
    per_order = details.groupBy("order_id").agg(F.sum(line_revenue_col()).alias("rev"))
    month = period_start(F.to_date("order_date"), MONTHLY)
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = (dated.select("order_id", "customer_id", month.alias("month")).join(per_order, "order_id", "left")
               .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("rev").alias("rev")))
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = (cohorts.groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("n_active"), F.sum("n").alias("n_orders"),
                   F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue")))
    first = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_active")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("long")
    return active.select("cohort_month", since.alias("months_since"),
                         first.over(Window.partitionBy("cohort_month")).alias("n_customers"),
                         "n_active", "n_orders", "total_revenue")


def supplier_monthly_revenue(lines_with_supplier: DataFrame) -> DataFrame:
    """Per month and supplier id: lines, quantity and revenue; lines of products without a known
    supplier form the null group."""
    month = period_start(F.to_date("order_date"), MONTHLY)
    return (lines_with_supplier.where(F.col("order_date").isNotNull())
            .groupBy(month.alias("period_start"), "supplier_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum("line_revenue").cast("decimal(18,2)").alias("total_revenue")))


def line_revenue_col() -> Column:
    return line_revenue(F.col("quantity"), F.col("unit_price"))
