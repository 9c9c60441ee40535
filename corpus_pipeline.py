"""From raw documents to packed training sequences.

``run(spark, folder)`` reads the table ``documents`` of ``folder`` and applies ``STAGES`` in order.  Each stage takes
the documents that the one before kept, and its result is stored in the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.io import cut_lineage, read_table
from salesflow.llm import language, near_duplicates, packing, toxicity
from salesflow.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is under one half."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text has a recognised language; those without any letter go."""
    found = language.predict_languages(docs, language.train(docs))
    return found.where("lang_pred <> 'und'").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class: the smallest id's, or any row where no id is known or rows repeat it."""
    docs = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))  # ids can be null or repeated, rows cannot
    classes = (near_duplicates.near_duplicate_classes(docs.select(F.col("_row").alias("doc_id"), "text"), shingle=3, radius=2)
               .select(F.col("doc_id").alias("_row"), "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row"))
    kept = docs.select("_row", "doc_id").join(classes, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return docs.join(kept, "_row", "left_semi").drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
