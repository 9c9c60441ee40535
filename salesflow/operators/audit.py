"""The operation log: audit rows for catalogue and stock changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..io import cut_lineage
from .ordering import global_row_number

LOG_COLUMNS = ["table_name", "operation_type", "source_seq", "record_id", "log_id", "user_name",
               "operation_date", "additional_info"]


def _rows(df: DataFrame, table: str, op, record, info) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), op.alias("operation_type"),
                     F.col("seq").alias("source_seq"), record.cast("long").alias("record_id"),
                     info.alias("additional_info"))


def catalogue_rows(outcomes: DataFrame) -> DataFrame:
    """products INSERT / UPDATE / DELETE rows for successful requests."""
    ok = outcomes.where(F.col("status") == "ok")
    op = (F.when(F.col("action") == "ADD", F.lit("INSERT"))
          .when(F.col("action") == "UPDATE", F.lit("UPDATE")).otherwise(F.lit("DELETE")))
    info = F.concat_ws("", F.lit("product "), F.col("action"),
                       F.when(F.col("product_code").isNotNull(), F.concat(F.lit(" code "), F.col("product_code"))))
    return _rows(ok, "products", op, F.col("product_id"), info)


def inventory_rows(movements: DataFrame, alerts: DataFrame, errors: DataFrame) -> DataFrame:
    """inventory UPDATE rows per movement, ALERT rows per alert and ERROR rows per unapplied event."""
    up = _rows(movements, "inventory", F.lit("UPDATE"), F.col("product_id"),
               F.concat_ws("", F.lit("quantity -"), F.col("quantity").cast("string"),
                           F.lit(", balance "), F.col("balance").cast("string")))
    al = _rows(alerts, "inventory", F.lit("ALERT"), F.col("product_id"),
               F.concat_ws("", F.lit("low stock: balance "), F.col("balance").cast("string"),
                           F.lit(" <= reorder level "), F.col("reorder_level").cast("string")))
    er = _rows(errors, "inventory", F.lit("ERROR"), F.lit(None),
               F.concat_ws("", F.lit("no warehouse for product "), F.col("product_id").cast("string")))
    return up.unionByName(al).unionByName(er)


def finish_log(rows: DataFrame, now: dt.datetime, user: str, first_id: int = 1) -> DataFrame:
    """Number the rows (by source seq, then table and operation) and stamp user and time."""
    kind = (F.when(F.col("table_name") == "products", 0).otherwise(1) * 10
            + F.when(F.col("operation_type") == "ERROR", 2).when(F.col("operation_type") == "ALERT", 1).otherwise(0))
    # The rows come from whole catalogue and stock runs; stage them once so the range bounds and the
    # numbering read the staged rows instead of running those jobs again.
    staged = cut_lineage(rows.withColumn("_kind", kind))
    numbered = global_row_number(staged, [F.col("source_seq"), F.col("_kind")], F.col("source_seq"), "log_id",
                                 start=first_id)
    return numbered.select("table_name", "operation_type", "source_seq", "record_id", "log_id",
                           F.lit(user).alias("user_name"), F.lit(now).alias("operation_date"), "additional_info")


def catalogue_log(outcomes: DataFrame, now: dt.datetime, user: str, first_id: int = 1) -> DataFrame:
    return finish_log(catalogue_rows(outcomes), now, user, first_id)
