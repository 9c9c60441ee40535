"""Reading and writing the tables the jobs work on.

Tables are Parquet; a folder of tables holds one ``<name>.parquet`` per table.  Intermediate and
output tables of a run go under the shared checkpoint folder named by ``spark.checkpoint.dir`` so that
they survive the loss of an executor and are visible to every node of the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 1 << 19
_FEW_TASKS = 8
_BROADCAST_ROWS = 1 << 17


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all nodes of the cluster")
    return base.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and return a DataFrame reading it.

    Used after iterative steps, and before an intermediate is read several times, so that plans stay
    short, the intermediate is computed once, and a lost executor does not replay the whole history.
    The written table is computed in a single job (unlike an RDD checkpoint of an unpersisted plan),
    keeps column pruning and filter pushdown, and carries file sizes for join planning.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, rows: int, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many tasks as its number of ``rows`` needs.

    What a task sorts or groups then stays the same size however large the table grows, whatever the session's number of
    shuffle partitions.  A small table is left as it is, for Spark to partition or broadcast.
    """
    tasks = -(-rows // rows_per_task)
    return df.repartition(tasks, *keys) if tasks > _FEW_TASKS else df


def look_up(df: DataFrame, rows: int, table: DataFrame, key: str, how: str = "left", *,
            rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join ``df``, which has about so many ``rows``, to the columns of ``table`` by ``key``; ``how`` is "left" or "inner".

    Only ``table`` is held in memory: whole if it is small, else the part that a task's keys need.  The rows of ``df`` pass by
    unsorted, so a key that most of them share takes no more memory than others.
    """
    if rows <= _FEW_TASKS * rows_per_task:
        return df.join(table, key, how)
    if table.count() <= _BROADCAST_ROWS:
        return df.join(F.broadcast(table), key, how)
    held = spread(table, rows, key, rows_per_task=rows_per_task).hint("shuffle_hash")
    return spread(df, rows, key, rows_per_task=rows_per_task).join(held, key, how)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)
