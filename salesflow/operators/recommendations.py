"""Products to offer each customer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..io import cut_lineage
from .ordering import global_row_number


def recommend_products(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each customer the ``k`` products with the most buyers that they haven't bought yet, as ``recommendation_rank`` 1 to ``k``.

    ``purchases`` has ``customer_id`` and ``product_id``; rows with a null or an unknown product are ignored.  ``products`` has
    ``product_id`` and ``discontinued`` (0, 1 or null for 0).  Equal numbers of buyers are ordered by the smaller ``product_id``.

    Products get places by their number of buyers.  What a customer bought leaves gaps between its places, and the first ``k``
    places in the gaps are the answer, so customers are never paired with products that they neither bought nor are offered.
    """
    bought = cut_lineage(purchases.where("customer_id is not null").select("customer_id", "product_id").distinct()
                         .join(products.select("product_id"), "product_id", "left_semi"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    offered = cut_lineage(products.where("product_id is not null and coalesce(discontinued, 0) = 0").select("product_id").distinct()
                          .join(buyers, "product_id", "left").select("product_id", F.coalesce("buyers", F.lit(0)).alias("buyers")))
    size = offered.agg(F.count(F.lit(1)).alias("n"), F.max("product_id").alias("last")).first()
    order = F.col("product_id") / F.lit(float((size["last"] or 0) + 1)) - F.col("buyers")
    placed = cut_lineage(global_row_number(offered, [F.desc("buyers"), F.asc("product_id")], order, "place").select("product_id", "place"))

    # The place after the last ends the last gap of every customer.
    ends = bought.select("customer_id").distinct().withColumn("place", F.lit(size["n"] + 1).cast("long"))
    taken = bought.join(placed, "product_id").select("customer_id", F.col("place").cast("long").alias("place")).unionByName(ends)
    by_place = Window.partitionBy("customer_id").orderBy("place")
    gaps = (taken.select("customer_id", "place", F.lag("place", 1, 0).over(by_place).alias("after"), F.row_number().over(by_place).alias("nth"))
            .withColumn("found", F.col("after") - F.col("nth") + 1)  # free places before the gap
            .where((F.col("place") > F.col("after") + 1) & (F.col("found") < k)))
    step = F.explode(F.sequence(F.lit(1), F.least(F.col("place") - F.col("after") - 1, k - F.col("found")).cast("int")))
    chosen = gaps.select("customer_id", "after", "found", step.alias("step")).select(
        "customer_id", (F.col("found") + F.col("step")).cast("long").alias("recommendation_rank"), (F.col("after") + F.col("step")).alias("place"))
    return chosen.join(placed, "place").select("customer_id", "recommendation_rank", "product_id")
