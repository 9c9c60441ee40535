"""Summary rows per category and per product, to stand beside the totals of each period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import mean_to_cents
from ..functions.periods import GRAINS, period_end_of, with_periods
from ..io import cut_lineage, spread

SEGMENT_KEY = ["period_type", "period_start", "category_id", "product_id"]
_DAYS_PER_TASK = 1 << 18  # a day counts in one period of each kind


def segment_summaries(lines: DataFrame, products: DataFrame, categories: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Totals of every period by ``category_id`` (``product_id`` is null) and by ``product_id`` (``category_id`` is null).

    ``lines`` has ``product_id``, ``order_date``, ``quantity`` and ``line_revenue``; those of unknown products are left out.  Lines are dealt
    out by product, and their daily sums once more by category and name, so that all periods are summed up where their lines are.
    """
    sums = [F.sum(c).alias(c) for c in ("n_lines", "quantity", "revenue")]
    sold = cut_lineage(lines.where("order_date is not null")
                       .select(F.to_date("order_date").alias("day"), "product_id", "quantity", F.col("line_revenue").alias("revenue")))
    rows = sold.count()
    days = (spread(sold, rows, "product_id", rows_per_task=_DAYS_PER_TASK).groupBy("product_id", "day")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    names = spread(products.select("product_id", "product_name", "category_id"), rows, "product_id", rows_per_task=_DAYS_PER_TASK)
    known = categories.select("category_id", F.lit(True).alias("known"))
    named = days.join(names, "product_id").join(F.broadcast(known), "category_id", "left")

    def summed(days: DataFrame, segment: str) -> DataFrame:
        key = ["period_type", "period_start", segment]
        dated = with_periods(days.select("day", segment, "product_name", "n_lines", "quantity", "revenue"), "day", grains)
        first = F.min(F.struct((-F.col("quantity")).alias("less"), "product_name"))
        return dated.groupBy(*key, "product_name").agg(*sums).groupBy(*key).agg(*sums, first.alias("first"))

    by_category = spread(named.where("known"), rows, "category_id", "product_name", rows_per_task=_DAYS_PER_TASK)
    revenue = F.col("revenue").cast("decimal(18,2)")
    return (summed(by_category, "category_id").unionByName(summed(named, "product_id"), allowMissingColumns=True)
            .select(*SEGMENT_KEY, period_end_of(F.col("period_type"), F.col("period_start")).alias("period_end"),
                    F.col("quantity").cast("long").alias("total_quantity"), revenue.alias("total_revenue"),
                    mean_to_cents(revenue, F.col("n_lines")).alias("avg_order_value"), F.col("first.product_name").alias("top_selling_product")))
