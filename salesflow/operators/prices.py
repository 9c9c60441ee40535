"""List prices over time, and what products sold for beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_revenue
from ..functions.periods import MONTHLY, period_start
from ..io import cut_lineage
from .ordering import prefix_max


def _moment(time: str, turn: int) -> Column:
    """Microseconds of a time, doubled, so that price changes come before the orders of the same moment."""
    return F.unix_micros(F.col(time).cast("timestamp")) * 2 + turn


def list_prices_at(lines: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``list_price`` to ``lines`` (``product_id``, ``order_date``): the product's list price at the time of the order.

    ``changes`` has ``product_id``, ``seq``, ``requested_at`` and ``unit_price``.  Of a product's changes requested by the time of an order,
    the one with the largest ``seq`` holds; before any, ``products.unit_price``.  Lines of unknown products are left out.  Only lines of
    products with a change are put in order, and those of a common product are spread over ranges of time.
    """
    change = F.max(F.struct("seq", F.col("unit_price").alias("price"))).alias("change")
    steps = cut_lineage(changes.groupBy("product_id", _moment("requested_at", 0).alias("at")).agg(change))
    changed = steps.select("product_id", F.lit(True).alias("_changed")).distinct()
    known = (lines.join(products.select("product_id", F.col("unit_price").alias("_stored")), "product_id")
             .join(changed, "product_id", "left"))
    still = known.where("_changed is null").withColumn("list_price", F.col("_stored"))
    moving = known.where("_changed").withColumn("at", _moment("order_date", 1))
    ordered = prefix_max(moving.unionByName(steps, allowMissingColumns=True), "product_id", "at", "change")
    dated = ordered.where("_changed").withColumn("list_price", F.coalesce("change_before.price", "_stored"))
    return still.unionByName(dated.select(still.columns)).drop("_stored", "_changed")


def list_price_variance(lines: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units and revenue of each product beside the revenue at list price, and the lines that departed from it."""
    priced = list_prices_at(lines.where("order_date is not null"), changes, products)
    month = period_start(F.to_date("order_date"), MONTHLY)
    return (priced.groupBy(month.alias("period_start"), "product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("total_quantity"),
                 F.sum("line_revenue").cast("decimal(18,2)").alias("total_revenue"),
                 F.sum(line_revenue(F.col("quantity"), F.col("list_price"))).cast("decimal(18,2)").alias("list_revenue"),
                 F.count_if(F.col("unit_price") != F.col("list_price")).alias("n_off_list")))
