"""Products bought together.

Pairs are counted order by order.  An order of m products has m * m pairs, so wide orders are not spelled out: products that
occur in the same wide orders share all counts from them, and only such groups of products are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..io import cut_lineage, spread

WIDE_ORDER = 100


def _pairs(rows: DataFrame, holder: str, member: str) -> DataFrame:
    """``a``, ``b`` and ``n``: how many holders have both members, for each ordered pair of different members."""
    met = rows.groupBy(holder).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    sets = rows.groupBy(holder).agg(F.array_sort(F.collect_set(member)).alias("all"))
    firsts = sets.select("all", F.posexplode("all").alias("at", "a"))
    once = (spread(firsts.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")), met, "a", "b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    both = once.select(F.inline(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))))
    return spread(both, met, "a")


def _wide_candidates(wide: DataFrame, best: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Products of wide orders by group, the orders that two groups share, and each group's first products.

    Of a group's members that meet a product in wide orders alone, only the first ``best`` + 1 can be among its best.
    """
    groups = cut_lineage(wide.groupBy("product_id").agg(F.array_sort(F.collect_set("order_id")).alias("orders"))
                         .select("product_id", F.sha2(F.to_json("orders"), 256).alias("group"), "orders"))
    held = groups.dropDuplicates(["group"]).select("group", F.explode("orders").alias("order_id"))
    own = groups.dropDuplicates(["group"]).select(F.col("group").alias("a"), F.col("group").alias("b"), F.size("orders").cast("long").alias("n"))
    shared = cut_lineage(_pairs(held, "order_id", "group").unionByName(own))
    place = F.row_number().over(Window.partitionBy("group").orderBy("product_id"))
    firsts = groups.select("group", "product_id").withColumn("place", place).where(F.col("place") <= best + 1).drop("place")
    return groups.select("product_id", "group"), shared, firsts


def companion_products(details: DataFrame, products: DataFrame, best: int = 5, wide_order: int = WIDE_ORDER) -> DataFrame:
    """The ``best`` other products that share the most orders with each product; ties go to the smaller id.

    Returns ``product_id``, ``companion_rank``, ``companion_id``, ``n_orders`` (holding both) and ``product_orders``.  Repeated lines
    and lines of unknown products don't count.
    """
    lines = spread(details.select("order_id", "product_id").where("order_id is not null"), details.count(), "order_id")
    bought = cut_lineage(lines.distinct()
                         .join(products.select("product_id").distinct(), "product_id", "left_semi"))
    dealt = spread(bought, bought.count(), "order_id")
    widths = dealt.groupBy("order_id").agg((F.count(F.lit(1)) > wide_order).alias("wide"))
    sized = dealt.join(widths, "order_id")
    pairs = _pairs(sized.where("not wide"), "order_id", "product_id")
    wide = sized.where("wide")
    if not wide.isEmpty():
        groups, shared, firsts = _wide_candidates(wide, best)
        a, b = (groups.select(F.col("product_id").alias(c), F.col("group").alias(f"{c}_group")) for c in "ab")
        both = shared.select(F.col("a").alias("a_group"), F.col("b").alias("b_group"), F.col("n").alias("more"))
        met = (pairs.join(a, "a", "left").join(b, "b", "left").join(both, ["a_group", "b_group"], "left")
               .select("a", "b", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")))
        only_wide = (a.join(both, "a_group").join(firsts.select(F.col("group").alias("b_group"), F.col("product_id").alias("b")), "b_group")
                     .where("a <> b").select("a", "b", F.col("more").alias("n")))
        # A pair of both kinds has its whole count in the first and a part of it in the second.
        pairs = met.unionByName(only_wide).groupBy("a", "b").agg(F.max("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "b"))
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return (pairs.withColumn("companion_rank", rank).where(F.col("companion_rank") <= best)
            .select(F.col("a").alias("product_id"), F.col("companion_rank").cast("long").alias("companion_rank"),
                    F.col("b").alias("companion_id"), F.col("n").alias("n_orders"))
            .join(orders, "product_id"))
