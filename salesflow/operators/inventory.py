"""Stock: depletion by order-line events, stock movements, low-stock alerts and stock reports.

Each applicable order-line event subtracts its whole quantity from the stock row of (default
warehouse, product).  The balance after an event is the stored quantity minus a running sum of the
product's earlier events, which is a prefix sum per product in ``seq`` order.

A product may carry a large share of all events, so the prefix sum is not a single window per
product: events are cut into ``seq`` ranges (the same ranges for every product), summed per
(product, range), the range totals are prefix-summed per product (a small table), and each event adds
its range's offset to a running sum inside its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import with_range_bucket, default_buckets


def line_events(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line INSERT and UPDATE events, once per seq, with a product id and quantity of a known product."""
    ev = (changes.where((F.col("entity") == "ORDER_DETAILS") & F.col("op").isin("INSERT", "UPDATE")
                        & F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
          .select("seq", "product_id", "quantity")
          .dropDuplicates(["seq"]))
    return ev.join(products.select("product_id"), "product_id", "left_semi")


def default_warehouse(warehouses: DataFrame):
    """The smallest warehouse id, or None when there is no warehouse (one number reaches the driver)."""
    return warehouses.agg(F.min("warehouse_id")).first()[0]


def running_totals(events: DataFrame, part: str, order: str, value: str, buckets: int | None = None) -> DataFrame:
    """Add ``_run`` (sum of ``value``) and ``_cnt`` (row count) over rows of the same ``part`` up to this one.

    Skew-safe: rows are cut into global ``order`` ranges, so one hot ``part`` spreads over many tasks.
    """
    b = buckets or default_buckets(events)
    staged = with_range_bucket(events, F.col(order), b)
    w = Window.partitionBy(part, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    staged = (staged.withColumn("_lrun", F.sum(value).over(w))
              .withColumn("_lcnt", F.count(F.lit(1)).over(w)))
    per = staged.groupBy(part, "_bucket").agg(F.sum(value).alias("_bsum"), F.count(F.lit(1)).alias("_bcnt"))
    pw = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(part, "_bucket",
                         F.coalesce(F.sum("_bsum").over(pw), F.lit(0)).alias("_osum"),
                         F.coalesce(F.sum("_bcnt").over(pw), F.lit(0)).alias("_ocnt"))
    return (staged.join(offsets, [part, "_bucket"])
            .withColumn("_run", F.col("_osum") + F.col("_lrun"))
            .withColumn("_cnt", F.col("_ocnt") + F.col("_lcnt"))
            .drop("_bucket", "_lrun", "_lcnt", "_osum", "_ocnt"))


def stock_movements(events: DataFrame, inventory: DataFrame, warehouse_id) -> DataFrame:
    """One movement per event: seq, warehouse_id, product_id, quantity, balance after it, is_update.

    ``is_update`` is true when the stock row existed before the event (stored, or created by an
    earlier event).  A stored null quantity keeps the balance null.
    """
    stock = (inventory.where(F.col("warehouse_id") == F.lit(warehouse_id))
             .select("product_id", F.col("quantity").alias("_start"), F.lit(True).alias("_stored")))
    run = running_totals(events, "product_id", "seq", "quantity")
    return (run.join(stock, "product_id", "left")
            .select("seq", F.lit(warehouse_id).cast("long").alias("warehouse_id"), "product_id",
                    F.col("quantity").cast("long").alias("quantity"),
                    F.when(F.col("_stored"), F.col("_start") - F.col("_run"))
                    .otherwise(-F.col("_run")).cast("long").alias("balance"),
                    (F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_cnt") > 1)).alias("is_update")))


def apply_inventory(events: DataFrame, inventory: DataFrame, warehouse_id) -> DataFrame:
    """The whole inventory after all events: untouched rows as they were, changed and created rows updated.

    Events are summed per product first (partial aggregation), so the join with the stock table sees
    one row per touched product.  With no warehouse nothing is applied.
    """
    inv = inventory.select("warehouse_id", "product_id", "quantity")
    if warehouse_id is None:
        return inv
    used = (events.groupBy("product_id").agg(F.sum("quantity").alias("_used"))
            .withColumn("warehouse_id", F.lit(warehouse_id).cast("long")))
    joined = inv.withColumn("_stored", F.lit(True)).join(used, ["warehouse_id", "product_id"], "full_outer")
    qty = (F.when(F.col("_used").isNull(), F.col("quantity"))
           .when(F.col("_stored").isNull(), -F.col("_used"))
           .otherwise(F.col("quantity") - F.col("_used")))
    return joined.select("warehouse_id", "product_id", qty.cast("long").alias("quantity"))


def low_stock_alerts(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Movements that update an existing stock row and leave it at or below the product's reorder level."""
    return (movements.where(F.col("is_update") & F.col("balance").isNotNull())
            .join(products.select("product_id", "reorder_level"), "product_id")
            .where(F.col("reorder_level").isNotNull() & (F.col("balance") <= F.col("reorder_level")))
            .select("seq", "warehouse_id", "product_id", "balance", "reorder_level"))


def stock_errors(events: DataFrame) -> DataFrame:
    """Events that cannot be applied because there is no warehouse."""
    return events.select("seq", "product_id")


def reorder_report(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product: stock rows, total stock (0 when none) and whether it is at or below the reorder level."""
    per = inventory.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_stock_rows"), F.sum("quantity").alias("_s"))
    return (products.select("product_id", "product_name", "reorder_level", "units_on_order")
            .join(per, "product_id", "left")
            .select("product_id", "product_name", "reorder_level", "units_on_order",
                    F.coalesce("n_stock_rows", F.lit(0)).cast("long").alias("n_stock_rows"),
                    F.coalesce("_s", F.lit(0)).cast("long").alias("stock"))
            .withColumn("low", F.col("stock") <= F.col("reorder_level")))


def warehouse_stock(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per warehouse: stock rows, total units (0 when none) and rows below zero."""
    per = inventory.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("quantity").alias("_t"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("n_negative"))
    return (warehouses.select("warehouse_id", "warehouse_name").join(per, "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name",
                    F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
                    F.coalesce("_t", F.lit(0)).cast("long").alias("total_quantity"),
                    F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative")))
