"""The manager hierarchy: depth and top manager of every employee by pointer jumping.

Each round replaces every unresolved employee's pointer by its target's pointer, doubling the
distance covered, so a chain of length d resolves in about log2(d) rounds (each a join on the
pointer).  An employee whose chain reaches a missing manager or a cycle never resolves and gets nulls.
Each round's table is checkpointed to keep the plan short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..io import cut_lineage


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """employee_id, manager_id, depth and top_manager_id (nulls below a missing manager or in a cycle)."""
    emp = employees.select("employee_id", "manager_id").dropDuplicates(["employee_id"])
    ids = emp.select(F.col("employee_id").alias("ptr"), F.lit(True).alias("_exists"))
    # state: node, ptr (the node reached so far), dist (edges walked), done (ptr is a top manager),
    # bad (ptr is a manager id that is not an employee)
    state = (emp.join(ids, emp["manager_id"] == ids["ptr"], "left")
             .select("employee_id",
                     F.coalesce("manager_id", "employee_id").alias("ptr"),
                     F.when(F.col("manager_id").isNull(), 0).otherwise(1).cast("long").alias("dist"),
                     F.col("manager_id").isNull().alias("done"),
                     (F.col("manager_id").isNotNull() & F.col("_exists").isNull()).alias("bad")))
    state = cut_lineage(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        open_ = state.where(~F.col("done") & ~F.col("bad"))
        if open_.isEmpty():
            break
        target = state.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("done").alias("t_done"),
                              F.col("bad").alias("t_bad"))
        stepped = (open_.join(target, "ptr", "left")
                   .select("employee_id", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"),
                           F.col("t_done").alias("done"), F.col("t_bad").alias("bad")))
        state = cut_lineage(state.where(F.col("done") | F.col("bad")).unionByName(stepped))
    resolved = state.select("employee_id",
                            F.when(F.col("done"), F.col("dist")).alias("depth"),
                            F.when(F.col("done"), F.col("ptr")).alias("top_manager_id"))
    return emp.join(resolved, "employee_id", "left").select("employee_id", "manager_id", "depth", "top_manager_id")
