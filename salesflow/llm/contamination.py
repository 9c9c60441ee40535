"""Benchmark items that occur in training documents, and their removal.

A window is ten words in a row of a benchmark item; an item of fewer words is one window.  Documents are scanned for all
windows without looking at every position: of the ``length`` words of a window, the first ``length // 2 + 1`` words
from some position divisible by the rest of its length lie inside it wherever it occurs.  Only these anchors are hashed and looked
up in a broadcast hash set of the benchmark's; the windows around an anchor that is found are then compared as text.

Words are runs of digits, letters and all characters beyond ASCII; A-Z count as lower case.  A null text has no words.
Everything is built of Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..io import cut_lineage

WINDOW = 10
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_INSIDE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Long texts are scanned in pieces of this many words, a multiple of every distance between anchors.
_PIECE = 5040
# The hash set is broadcast up to this many anchors of 8 bytes; with more, Spark chooses the join by size.
BROADCAST_ANCHORS = 4_000_000
_MARKER = 0


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, f"{_BETWEEN}+"), "")


def _anchor(length: int) -> tuple[int, int]:
    """Words of an anchor, and the distance between anchors, so that each window of ``length`` words holds one."""
    size = length // 2 + 1
    return size, length - size + 1


def benchmark_windows(benchmark: DataFrame, longest: int = WINDOW) -> DataFrame:
    """Each item's windows: ``item_id``, ``length`` in words and ``window``, its words joined by spaces."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(longest))
    starts = items.select("item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
    return starts.select("item_id", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("window")).distinct()


def _anchor_set(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The distinct hashes of all anchors that the windows can hold, and the marker that every document carries."""
    parts = F.split("window", " ")
    found = F.lit(None).cast("array<bigint>")
    for length in lengths:
        size, step = _anchor(length)
        hashes = F.array(*[F.xxhash64(F.slice(parts, i + 1, size)) for i in range(step)])
        found = F.when(F.col("length") == length, hashes).otherwise(found)
    marker = windows.sparkSession.range(1).select(F.lit(_MARKER).cast("bigint").alias("anchor"))
    return windows.select(F.explode(found).alias("anchor")).unionByName(marker).distinct()


_ANCHORS = "array<struct<length int, at int, anchor bigint, near array<string>>>"


def _anchors(piece: Column, length: int) -> Column:
    """The anchors of windows of ``length`` words in a piece, each with the words of all windows that may hold it."""
    size, step = _anchor(length)

    def anchor(i: Column) -> Column:
        start = F.greatest(i - (step - 1), F.lit(1))
        return F.struct(F.lit(length), start, F.xxhash64(F.slice(piece, i, size)), F.slice(piece, start, i + length - start))

    last = F.size(piece) - size + 1
    found = F.when(last >= 1, F.transform(F.sequence(F.lit(1), last, F.lit(step)), anchor))
    return F.coalesce(found.cast(_ANCHORS), F.array().cast(_ANCHORS))


def _marked(first: Column) -> Column:
    """One entry that every document's first piece carries, whatever its text."""
    marker = F.array(F.struct(F.lit(0), F.lit(0), F.lit(_MARKER), F.lit(None).cast("array<string>")))
    return F.when(first, marker.cast(_ANCHORS)).otherwise(F.array().cast(_ANCHORS))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place in ``docs`` (``text`` and other columns) where one of ``windows`` occurs.

    Returns the other columns with ``n_words``, ``start`` (a word, from 1), ``length`` and ``window``.  Each document has one
    more row, a marker of ``length`` 0 and no ``window``, so that documents without hits stay.
    """
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most one for each window length
    anchors = _anchor_set(windows, lengths)
    known = windows.select("window", F.lit(True).alias("known")).distinct()
    if anchors.count() <= BROADCAST_ANCHORS:
        anchors, known = F.broadcast(anchors), F.broadcast(known)
    kept = [c for c in docs.columns if c != "text"]
    split = docs.select(*kept, words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    kept.append("n_words")
    piece_starts = F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)), F.lit(_PIECE))
    longest = max(lengths, default=1)
    pieces = split.select(*kept, F.inline(F.transform(piece_starts, lambda s: F.struct(
        s.alias("before"), F.slice("words", s + 1, _PIECE + longest - 1).alias("piece")))))
    anchors_of_piece = F.concat(_marked(F.col("before") == 0), *[_anchors(F.col("piece"), n) for n in lengths])
    found = (pieces.select(*kept, "before", F.inline(anchors_of_piece))
             .join(anchors, "anchor", "left_semi"))
    marker = F.col("length") == 0
    last = F.size("near") - F.col("length") + 1
    around = F.when(~marker & (last >= 1), F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        (F.col("at") + i - 1).alias("place"), F.array_join(F.slice("near", i, F.col("length")), " ").alias("window"))))
    return (found.select(*kept, "before", "length", F.inline_outer(around))
            .where(marker | (F.col("place") <= _PIECE))  # the windows after those belong to the next piece
            .join(known, "window", "left").where(marker | F.col("known"))
            .select(*kept, (F.col("before") + F.coalesce("place", F.lit(0))).alias("start"), "length", "window"))


def _new_words(hits: DataFrame, row: str) -> DataFrame:
    """Add ``reached``, the last word that earlier hits of the same ``row`` cover, and ``new``, the words only this one adds."""
    earlier = Window.partitionBy(row).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length") - 1
    return (hits.withColumn("reached", F.coalesce(F.max(end).over(earlier), F.lit(0)))
            .withColumn("new", F.greatest(end - F.greatest(F.col("reached"), F.col("start") - 1), F.lit(0))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, longest: int = WINDOW) -> DataFrame:
    """How much of each document occurs in benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one row for each row of ``docs``, also where
    ids are null or repeated: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window) and ``items``, the ids of the
    items with occurring windows, sorted as strings.  Items with the same id count once, items without an id not at all.
    """
    windows = cut_lineage(benchmark_windows(benchmark, longest))
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    hits = cut_lineage(window_hits(rows, windows))
    counts = (_new_words(hits, "_row").groupBy("_row")
              .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").cast("bigint").alias("n_words"), F.sum("new").cast("bigint").alias("n_hit")))
    items = (hits.where("length > 0").select("_row", "window").distinct()
             .join(windows.select("item_id", "window").where("item_id is not null"), "window")
             .groupBy("_row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (counts.join(items, "_row", "left")
            .select("doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, longest: int = WINDOW, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the words that occur in benchmark items, or without every document that has such words.

    A removed word takes the characters up to the next word with it.  Columns other than ``text`` are kept as they are.
    """
    windows = cut_lineage(benchmark_windows(benchmark, longest))
    docs = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    hits = _new_words(window_hits(docs.select("_row", "text"), windows).where("length > 0"), "_row")
    if whole_documents:
        return docs.join(hits.select("_row").distinct(), "_row", "left_anti").drop("_row")
    between = F.struct((F.col("reached") + 1).alias("start"), (F.col("start") - F.col("reached") - 1).alias("n"))
    kept = (hits.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.when(F.col("start") > F.col("reached") + 1, between))).alias("_kept"),
        F.max(F.col("start") + F.col("length")).alias("_rest")))
    split = F.regexp_extract_all("text", F.lit(f"{_INSIDE}+{_BETWEEN}*"), 0)
    parts = F.transform("_kept", lambda k: F.array_join(F.slice("_words", k["start"], k["n"]), ""))
    rest = F.array_join(F.slice("_words", F.col("_rest"), F.size("_words") + 1), "")
    cleaned = F.concat(F.regexp_extract("text", f"^{_BETWEEN}*", 0), F.array_join(parts, ""), rest)
    joined = docs.join(kept, "_row", "left").withColumn("_words", F.when(F.col("_rest").isNotNull(), split))
    return joined.withColumn("text", F.when(F.col("_rest").isNull(), F.col("text")).otherwise(cleaned)).select(
        *[c for c in docs.columns if c != "_row"])
