"""Runs that publish tables: complete or not at all, and nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from salesflow.plans import catalog
from salesflow.published import publish, read_published

AT = dt.datetime(2026, 1, 1)


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="salesflow-out-")


def _folder_with(folder: str, **tables) -> str:
    """A folder with the tables of ``folder``, some of them replaced."""
    new = tempfile.mkdtemp(prefix="salesflow-in-")
    for file in os.listdir(folder):
        if file.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(folder, file), os.path.join(new, file))
    for name, df in tables.items():
        df.write.parquet(f"{new}/{name}.parquet")
    return new


def _totals(df):
    return df.where("category_id is null and product_id is null") if "period_type" in df.columns else df


def test_a_commit_shows_all_changes_or_none(spark, out):
    assert read_published(spark, out, "a") is None
    publish(spark, out, {"a": spark.range(2), "b": spark.range(3)})
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, out, {"a": spark.range(9)}, {"b": broken})
    assert (read_published(spark, out, "a").count(), read_published(spark, out, "b").count()) == (2, 3)
    publish(spark, out, {"a": spark.range(4)}, {"b": spark.range(5)})
    assert (read_published(spark, out, "a").count(), read_published(spark, out, "b").count()) == (4, 8)
