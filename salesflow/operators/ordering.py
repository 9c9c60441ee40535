"""Global order over large tables without a single-task window.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one task.  The operators here
split the sort key into ordered ranges ("buckets"), work inside each bucket with a partitioned window,
and stitch buckets together through a table with one row per bucket:

* ``global_row_number`` - 1, 2, 3 ... in a total order (ids, positions).
* ``global_rank``       - rank with gaps by a value, largest first (ties share a rank), computed on
  the distinct values and joined back, so a value shared by many rows costs one row.
* ``global_neighbours`` - the value of the previous and next row in a total order (lag / lead).

Bucket bounds are approximate quantiles of a numeric image of the leading sort key.  The image must
be non-decreasing in the sort order, so equal keys always fall in the same bucket and bucket numbers
rise with the key.  Only the bounds (at most ``buckets - 1`` numbers) reach the driver.  The per-bucket
table has at most ``buckets`` rows, which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def with_range_bucket(df: DataFrame, key: Column, buckets: int) -> DataFrame:
    """Add ``_bucket``: the index of the quantile range holding ``key`` (a number; null counts as lowest).

    The range is found by a binary search over the bounds in the JVM (``Bucketizer``), so a row costs
    O(log buckets) comparisons.
    """
    key = F.coalesce(key.cast("double"), F.lit(float("-inf")))
    if buckets <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.percentile_approx(key, probs, max(10000, 10 * buckets)).alias("b")).first()["b"]
    bounds = sorted(set(float(b) for b in (bounds or []) if b is not None and b not in (float("inf"), float("-inf"))))
    if not bounds:
        return df.withColumn(_BUCKET, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    staged = df.withColumn("_bucket_key", key)
    cut = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket_d", handleInvalid="keep")
    return cut.transform(staged).withColumn(_BUCKET, F.col("_bucket_d").cast("int")).drop("_bucket_key", "_bucket_d")


def _bucket_offsets(df: DataFrame, descending: bool) -> DataFrame:
    """Per bucket: rows in buckets that come before it in the requested direction."""
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc(_BUCKET) if descending else F.asc(_BUCKET)
    # At most `buckets` rows: a single-partition window here is bounded by the bucket count.
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_BUCKET, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def global_row_number(df: DataFrame, order: Sequence[Column], key: Column, name: str,
                      buckets: int | None = None, start: Column | int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... over ``df`` in ``order``.

    ``key`` is a numeric image of ``order`` (non-decreasing along it); ``order`` must be total for a
    deterministic result.
    """
    b = buckets or default_buckets(df)
    staged = with_range_bucket(df, key, b)
    offsets = F.broadcast(_bucket_offsets(staged, descending=False))
    local = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    start = start if isinstance(start, Column) else F.lit(start)
    return (staged.withColumn("_local", local)
            .join(offsets, _BUCKET)
            .withColumn(name, (F.col("_offset") + F.col("_local") - 1 + start).cast("long"))
            .drop(_BUCKET, "_offset", "_local"))


def global_rank(df: DataFrame, value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a larger ``value`` (ties share a rank, gaps follow).

    Rows with a null value rank last, after every non-null value, as in a descending sort.  The rank
    is computed on the distinct values with their row counts (a value held by many rows is one row
    there) and joined back on the value, so no task sorts the rows of a common value.
    """
    b = buckets or default_buckets(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    nulls_key = F.when(F.col(value).isNull(), F.lit(float("-inf"))).otherwise(F.col(value).cast("double"))
    staged = with_range_bucket(counts, nulls_key, b)
    # rows with a larger value inside the same bucket, then rows in higher buckets
    w = Window.partitionBy(_BUCKET).orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = staged.groupBy(_BUCKET).agg(F.sum("_n").alias("_bn"))
    bw = Window.orderBy(F.desc(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(_BUCKET, F.coalesce(F.sum("_bn").over(bw), F.lit(0)).alias("_offset"))
    ranks = (staged.withColumn("_above", F.coalesce(F.sum("_n").over(w), F.lit(0)))
             .join(F.broadcast(offsets), _BUCKET)
             .select(F.col(value).alias("_v"), (F.col("_offset") + F.col("_above") + 1).cast("long").alias(name)))
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left").drop("_v")


def global_neighbours(df: DataFrame, order: Sequence[Column], key: Column, value: str,
                      prev_name: str, next_name: str, buckets: int | None = None) -> DataFrame:
    """Add ``prev_name`` / ``next_name``: ``value`` of the row just before / after in ``order``.

    Null at the two ends of the whole table.  ``order`` must be total.
    """
    b = buckets or default_buckets(df)
    staged = with_range_bucket(df, key, b)
    w = Window.partitionBy(_BUCKET).orderBy(*order)
    staged = (staged.withColumn("_rn", F.row_number().over(w))
              .withColumn("_lag", F.lag(value).over(w))
              .withColumn("_lead", F.lead(value).over(w)))
    ends = staged.groupBy(_BUCKET).agg(
        F.max("_rn").alias("_cnt"),
        F.min_by(value, "_rn").alias("_first"),
        F.max_by(value, "_rn").alias("_last"),
    )
    # At most `buckets` rows; only non-empty buckets appear, so neighbours skip empty ranges.
    bw = Window.orderBy(_BUCKET)
    edges = ends.select(
        _BUCKET, "_cnt",
        F.lag("_last").over(bw).alias("_prev_last"),
        F.lead("_first").over(bw).alias("_next_first"),
    )
    return (staged.join(F.broadcast(edges), _BUCKET)
            .withColumn(prev_name, F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_lag")))
            .withColumn(next_name, F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_first"))
                        .otherwise(F.col("_lead")))
            .drop(_BUCKET, "_rn", "_lag", "_lead", "_cnt", "_prev_last", "_next_first"))


def prefix_last_non_null(df: DataFrame, part: str, order: str, cols: Sequence[str], suffix: str = "_before",
                         buckets: int | None = None) -> DataFrame:
    """Add ``<col><suffix>``: the last non-null ``col`` among earlier rows (by ``order``) of the same ``part``.

    Rows are cut into global ``order`` ranges, so a ``part`` holding many rows is spread over many tasks:
    inside a range a window gives the last value so far; a per-(part, range) table (at most ``buckets``
    rows per part) carries the last value of earlier ranges.
    """
    b = buckets or default_buckets(df)
    staged = with_range_bucket(df, F.col(order), b)
    w = Window.partitionBy(part, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        staged = staged.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(w))
    per = staged.groupBy(part, _BUCKET).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols])
    pw = Window.partitionBy(part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per.select(part, _BUCKET, *[F.last(f"_last_{c}", ignorenulls=True).over(pw).alias(f"_prev_{c}")
                                          for c in cols])
    out = staged.join(carried, [part, _BUCKET], "left")
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_in_{c}"), F.col(f"_prev_{c}")))
    return out.drop(_BUCKET, *[f"_in_{c}" for c in cols], *[f"_prev_{c}" for c in cols])


def prefix_max(df: DataFrame, part: str, order: str, col: str, buckets: int | None = None) -> DataFrame:
    """Add ``<col>_before``: the largest ``col`` among earlier rows (by ``order``) of the same ``part``; nulls don't count.

    Spread over ranges of ``order`` as in ``prefix_last_non_null``.
    """
    staged = with_range_bucket(df, F.col(order), buckets or default_buckets(df))
    inside = Window.partitionBy(part, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (staged.groupBy(part, _BUCKET).agg(F.max(col).alias("_most"))
               .select(part, _BUCKET, F.max("_most").over(earlier).alias("_carried")))
    return (staged.withColumn("_inside", F.max(col).over(inside)).join(carried, [part, _BUCKET], "left")
            .withColumn(f"{col}_before", F.greatest("_inside", "_carried")).drop(_BUCKET, "_inside", "_carried"))
