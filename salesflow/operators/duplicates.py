"""Customers that were entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..io import cut_lineage

_BLANKS = " \t\r\n"


def customer_groups(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``master_id``, the smallest id of the entries that belong together.

    Two entries match if their company is the same and also their email or phone, without regard to case and blanks around them; matches
    carry over.  Every entry takes the smallest id known to any entry that it shares a value with, then the one that this id
    has taken itself, until nothing changes; chains of matches need few rounds, each staged.
    """
    value = [F.lower(F.trim(F.col(c), F.lit(_BLANKS))) for c in ("email", "phone")]
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col("company_name").alias("company"), v.alias("value")) for kind, v in enumerate(value)])
    held = (customers.select("customer_id", F.inline(keys)).where((F.col("value") != "") & (F.col("company") != ""))
            .select("customer_id", F.sha2(F.to_json(F.struct("kind", "company", "value")), 256).alias("key")))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    links = cut_lineage(held.join(shared, "key", "left_semi"))
    state = cut_lineage(links.select("customer_id", F.col("customer_id").alias("master_id")).distinct())
    while True:
        known = links.join(state, "customer_id")
        lowest = known.groupBy("key").agg(F.min("master_id").alias("lowest"))
        met = links.join(lowest, "key").groupBy("customer_id").agg(F.min("lowest").alias("lowest"))
        # The master that an entry leaves learns of the lower one too.
        told = state.join(met, "customer_id").groupBy(F.col("master_id").alias("customer_id")).agg(F.min("lowest").alias("told"))
        better = met.join(told, "customer_id", "left").select("customer_id", F.least("lowest", "told").alias("next"))
        further = better.select(F.col("customer_id").alias("next"), F.col("next").alias("after"))
        new = cut_lineage(state.join(better, "customer_id").join(further, "next", "left")
                          .select("customer_id", F.least("next", "after").alias("master_id"), (F.least("next", "after") < F.col("master_id")).alias("moved")))
        state = new.drop("moved")
        if new.where("moved").isEmpty():
            break
    return (customers.select("customer_id").join(state, "customer_id", "left")
            .select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id")))


def merge_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every entry with the master of its group, the group's entries and its orders."""
    groups = cut_lineage(customer_groups(customers))
    counted = orders.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    sizes = (groups.join(counted, "customer_id", "left").groupBy("master_id")
             .agg(F.count(F.lit(1)).alias("n_entries"), F.coalesce(F.sum("orders"), F.lit(0)).alias("n_orders")))
    return groups.join(sizes, "master_id").select("customer_id", "master_id", "n_entries", "n_orders")
