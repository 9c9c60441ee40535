"""The operators applied to whole tables of a folder: ``job(spark, folder) -> DataFrame``.

``folder`` holds one ``<table>.parquet`` per table.  Jobs that tokenize read the tokenizer files in the
folder named by the environment variable ``TOKENIZER_DIR``, which every executor must see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..io import read_table, run_folder
from . import bpe, contamination, filter_audit, language, near_duplicates, packing, phrases, search, toxicity, urls, warc
from .sampling import held_out


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to compare with a reference."""
    both = bpe.round_trip(tokenizer_file("byte_bpe_50k.json"))("text")
    return (read_table(spark, folder, "documents").select("doc_id", both.alias("both"))
            .select("doc_id", (F.length("both.ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("both.text").cast("binary"), 256).alias("decoded_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; four fifths of the documents may be trained on."""
    docs = read_table(spark, folder, "documents")
    return (language.predict_languages(docs.select("doc_id", "text"), language.train(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: shingles of 3 words, links at 2 differing bits or fewer."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"), shingle=3, radius=2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document with its offending words' places, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans"))


# Hosts and paths to let in or keep out; other URLs are judged by their words.
URL_RULES = (
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page by its URL, and the rule that decided."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, read every record back and report its payload."""
    archives = run_folder(spark, "warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), archives, date="2025-01-01T00:00:00Z")
    return (warc.resolve_revisits(warc.read_records(index, archives))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document whose id is divisible by 20, the ten best matches among all documents."""
    docs = read_table(spark, folder, "documents")
    return search.similar(docs, F.col("doc_id") % 20 == 0, k=10)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document gives away, as a count and a digest of their ids, and the words concerned."""
    found = contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove for each language in every order they could run.

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals; D: signs of markup or code; E: a copy of an
    earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").withColumn("words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    filters = [
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    counts = filter_audit.failure_counts(docs, read_table(spark, folder, "labels"), filters, F.coalesce("lang", F.lit("")))
    return filter_audit.audit_orders(counts, "ABCDE")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of 2 or 3 words in each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
