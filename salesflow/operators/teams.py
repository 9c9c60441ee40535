"""Sums over everyone below each manager, through all levels, also where chains of managers run in a circle.

Sums travel upwards by doubling: in round k everyone hands what was gathered so far to the manager 2^k levels up.  A
hierarchy of depth d needs about log2(d) rounds, each one join over the employees, however large a team is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..io import cut_lineage


def _circles(links: DataFrame) -> DataFrame:
    """``node`` and ``circle``, the smallest member, for every node that lies on a circle of ``links`` (``node``, ``up``)."""
    state = cut_lineage(links.where("up is not null").select("node", "up", F.least("node", "up").alias("lowest")))
    ends = -1
    while True:
        further = state.select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("lowest").alias("lowest2"))
        state = cut_lineage(state.join(further, "up").select("node", F.col("up2").alias("up"), F.least("lowest", "lowest2").alias("lowest"),
                                                             (F.col("lowest2") < F.col("lowest")).alias("fell")))
        before, (ends, fell) = ends, state.agg(F.countDistinct("up"), F.count_if("fell")).first()
        # As many ends after twice the way: all ends lie on circles.  Nothing lower on the way: every circle was walked around.
        if ends == 0 or (ends == before and fell == 0):
            break
    return state.join(state.select(F.col("up").alias("node")).distinct(), "node", "left_semi").select("node", F.col("lowest").alias("circle"))


def team_sums(members: DataFrame, values: Sequence[str], node: str = "employee_id", up: str = "manager_id") -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all nodes below it as ``team_<value>``.

    An ``up`` that is null or names no node ends a chain.  Members of a circle have the same team; each member counts once.
    """
    known = members.select(F.col(node).alias("up"))
    links = cut_lineage(members.select(F.col(node).alias("node"), F.col(up).alias("up"), *values)
                        .join(known.withColumn("_known", F.lit(True)), "up", "left")
                        .select("node", F.when(F.col("_known"), F.col("up")).alias("up"), *values))
    circles = _circles(links.select("node", "up"))
    # A circle becomes one node, its smallest member, without a manager.
    own = links.join(circles, "node", "left").withColumn("group", F.coalesce("circle", "node"))
    above = circles.select(F.col("node").alias("up"), F.col("circle").alias("up_circle"))
    upward: Column = F.when(F.col("circle").isNull(), F.coalesce("up_circle", "up"))
    state = cut_lineage(own.join(above, "up", "left").withColumn("up", upward).groupBy("group")
                        .agg(F.max("up").alias("up"), *[F.sum(v).alias(v) for v in values]))
    while not state.where("up is not null").isEmpty():
        handed = state.where("up is not null").groupBy(F.col("up").alias("group")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        further = state.select(F.col("group").alias("up"), F.col("up").alias("up2"))
        state = cut_lineage(state.join(handed, "group", "left").join(further, "up", "left")
                            .select("group", F.col("up2").alias("up"),
                                    *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]))
    return own.select(F.col("node").alias(node), "group").join(
        state.select("group", *[F.col(v).alias(f"team_{v}") for v in values]), "group").drop("group")


def team_sales(employees: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and revenue of every employee and of the whole team below them.

    ``lines`` has ``order_id`` and ``line_revenue``.  Orders count with or without lines.
    """
    revenue = lines.groupBy("order_id").agg(F.sum("line_revenue").alias("revenue"))
    own = (orders.where("employee_id is not null").select("order_id", "employee_id").join(revenue, "order_id", "left")
           .groupBy("employee_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    members = cut_lineage(employees.select("employee_id", "manager_id").join(own, "employee_id", "left")
                          .select("employee_id", "manager_id", F.lit(1).cast("long").alias("size"), F.coalesce("orders", F.lit(0)).alias("orders"),
                                  F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    return (members.join(team_sums(members, ["size", "orders", "revenue"]), "employee_id")
            .select("employee_id", F.col("team_size"), F.col("orders").alias("own_orders"),
                    F.col("revenue").cast("decimal(18,2)").alias("own_revenue"), "team_orders",
                    F.col("team_revenue").cast("decimal(18,2)").alias("team_revenue")))
