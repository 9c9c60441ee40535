"""Bounded samples of labelled documents, on which classifiers are trained on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for one document in ``folds``, by its id; those are kept out of training.  A null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """At most ``per_label`` texts of each label, as ``(text, label)``, in a fixed order.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``.  Ids are drawn by their hash
    before any text is read.  Nulls are left out and equal texts count once.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).select("doc_id", "label")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    sizes = labels.groupBy("label").count()
    # First a share of twice the bound, row by row, so that a label with many rows leaves few to be ranked.
    few = (labels.join(F.broadcast(sizes), "label").withColumn("_drawn", drawn)
           .where(F.col("_drawn") * F.col("count") < 2 * per_label))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_drawn", "doc_id"))
    chosen = few.withColumn("_rank", rank).where(F.col("_rank") <= per_label).select("doc_id", "label")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").collect()
    return sorted({(r["text"], r["label"]) for r in rows})
