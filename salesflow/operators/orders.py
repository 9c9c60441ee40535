"""Applying order change events to the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_order_events(changes: DataFrame) -> DataFrame:
    """Per order, its ORDERS event with the largest seq (repeated deliveries count once)."""
    ev = changes.where(F.col("entity") == "ORDERS").select("seq", "op", "order_id", "order_date")
    best = ev.groupBy("order_id").agg(F.max(F.struct("seq", "op", "order_date")).alias("e"))
    return best.select("order_id", F.col("e.seq").alias("seq"), F.col("e.op").alias("op"),
                       F.col("e.order_date").alias("event_date"))


def merge_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest event per order: DELETE removes it, INSERT / UPDATE keep or create the row.

    A non-null event date replaces the stored order date; an order created by the merge has every
    other column null.  Adds ``is_new``.  Applying the same events again gives the same table.
    """
    latest = latest_order_events(changes)
    cols = [c for c in orders.columns if c not in ("order_id", "order_date")]
    joined = orders.withColumn("_stored", F.lit(True)).join(latest, "order_id", "full_outer")
    kept = joined.where(F.col("op").isNull() | (F.col("op") != "DELETE"))
    kept = kept.where(F.col("_stored").isNotNull() | F.col("op").isin("INSERT", "UPDATE"))
    return kept.select("order_id",
                       F.coalesce(F.col("event_date"), F.col("order_date")).alias("order_date"),
                       *cols,
                       F.col("_stored").isNull().alias("is_new"))
