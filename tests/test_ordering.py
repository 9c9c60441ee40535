"""Bucketed global order equals plain single-partition windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesflow.operators.ordering import global_neighbours, global_rank, global_row_number


def _data(spark):
    rng = random.Random(3)
    # A hot value (0) holds a third of the rows.
    rows = [(i, 0 if i % 3 == 0 else rng.randint(-50, 500), rng.random()) for i in range(2000)]
    return spark.createDataFrame(rows, "id long, v long, x double")


def test_row_number_rank_and_neighbours(spark):
    df = _data(spark)
    w = Window.orderBy("v", "id")
    plain = {r.id: (r.rn, r.rk, r.p, r.n) for r in df.select(
        "id", F.row_number().over(w).alias("rn"), F.rank().over(Window.orderBy(F.desc("v"))).alias("rk"),
        F.lag("x").over(w).alias("p"), F.lead("x").over(w).alias("n")).collect()}
    out = global_row_number(df, [F.col("v"), F.col("id")], F.col("v"), "rn", buckets=16)
    out = global_rank(out, "v", "rk", buckets=16)
    out = global_neighbours(out, [F.col("v"), F.col("id")], F.col("v"), "x", "p", "n", buckets=16)
    got = {r.id: (r.rn, r.rk, r.p, r.n) for r in out.collect()}
    assert got == plain


def test_row_number_start(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "k")
    out = global_row_number(df, [F.col("k")], F.col("k"), "rn", buckets=7, start=101)
    assert sorted(r.rn for r in out.collect()) == list(range(101, 151))
