"""Tables that a run publishes together, so that readers see all of its changes or none.

Every published table is a list of slices, Parquet folders that are never changed once written.  A commit is one small file that
names the slices of all tables; writing it is the last step of a run.  A run that stops before leaves slices that no commit names, which
nobody reads.  Two runs that commit at once would write the same commit; the second fails and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SLICES = "table_name string, place int, slice string"


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The number of the last commit (0 before the first) and the slices of each table in it."""
    try:
        commits = spark.read.schema(_SLICES + ", version int").json(f"{root}/commits")
        rows = commits.join(commits.agg(F.max("version").alias("version")), "version", "left_semi").collect()  # a row for each slice
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    slices: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["table_name"], r["place"])):
        slices.setdefault(row["table_name"], []).append(row["slice"])
    return max((r["version"] for r in rows), default=0), slices


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` as the last commit under ``root`` left it, or None if it was never published."""
    slices = _latest(spark, root)[1].get(name)
    return None if slices is None else spark.read.parquet(*[f"{root}/{name}/{s}" for s in slices])


def write_slice(df: DataFrame, root: str, name: str) -> tuple[str, DataFrame]:
    """Write ``df`` as a slice of table ``name`` that no commit names yet; returns the slice's name and its rows."""
    part = uuid.uuid4().hex
    df.write.parquet(f"{root}/{name}/{part}")
    return part, df.sparkSession.read.parquet(f"{root}/{name}/{part}")


def publish(spark: SparkSession, root: str, replaced: Mapping[str, DataFrame] | None = None,
            added: Mapping[str, DataFrame] | None = None, written: Mapping[str, str] | None = None) -> int:
    """Write whole new tables and rows added to tables under ``root``, then commit them together; returns the commit's number.

    ``written`` names whole new tables that are on disk already, each by its slice (see ``write_slice``).
    """
    version, slices = _latest(spark, root)
    slices |= {name: [part] for name, part in (written or {}).items()}
    for frames, keeps in ((replaced or {}, False), (added or {}, True)):
        for name, df in frames.items():
            part, _ = write_slice(df, root, name)
            slices[name] = [*(slices.get(name, []) if keeps else []), part]
    rows = [(name, i, part) for name, parts in slices.items() for i, part in enumerate(parts)]
    spark.createDataFrame(rows, _SLICES).coalesce(1).write.json(f"{root}/commits/version={version + 1}")
    return version + 1


def next_id(spark: SparkSession, root: str, name: str, column: str) -> int:
    """One more than the largest ``column`` of a published table; 1 where there is none."""
    table = read_published(spark, root, name)
    last = None if table is None else table.agg(F.max(column)).first()[0]
    return 1 if last is None else int(last) + 1
