"""Near-duplicate documents by SimHash, found by hashing balls that meet in the middle.

Texts are fingerprinted with 64 bits from their word shingles.  Two fingerprints within ``radius`` bits
both lie within half the radius of some value between them.  So every distinct fingerprint emits all
values within half the radius, the values are shuffled, and fingerprints that meet at a value are
linked after a check of their distance.  At most one distinct fingerprint exists per value of a ball, so
no group of the shuffle outgrows a ball, however many copies a document has.

Connected fingerprints form one class.  Copies of a text share a fingerprint and never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..io import cut_lineage
from .arrays import slices
from .executors import arrow_udf

_SEED = 42
_SPREAD = 16  # tasks that share the links of one fingerprint


def _fingerprints(data: bytes, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text of a run."""
    hashes: list[int] = []
    counts = []
    data = data.lower()  # of bytes: only A-Z change
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        words = data[start:end].split()  # of bytes: at space and \t to \r only
        before = len(hashes)
        if len(words) > shingle:
            parts = zip(*[words[i:] for i in range(shingle)])
            hashes += [xxh64_intdigest(x, _SEED) for x in map(b" ".join, parts)]
        elif words:
            hashes.append(xxh64_intdigest(b" ".join(words), _SEED))
        counts.append(len(hashes) - before)
    n = np.array(counts)
    votes = np.zeros((len(n), 64), np.int64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        filled = np.flatnonzero(n)
        votes[filled] = np.add.reduceat(bits, (np.cumsum(n) - n)[filled], axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > n[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def shingle_simhash(shingle: int):
    """An Arrow UDF: the 64-bit SimHash of a text's ``shingle``-word shingles, as a signed number.

    A-Z are lower-cased and words end at ASCII white space.  A shingle counts as often as it occurs.  A
    text of fewer words is one shingle; null and wordless texts have fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [_fingerprints(*part, shingle) for part in slices(batch)]
            yield pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())

    return fingerprint


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a`` > ``b``) between distinct values of ``fingerprint`` that join all pairs within ``radius``.

    Pairs within the radius are always connected, by one link or over others that met at the same value.
    """
    half = (radius + 1) // 2
    masks = [_signed(sum(1 << b for b in flip)) for k in range(half + 1) for flip in combinations(range(64), k)]
    ball = F.transform(F.array(*map(F.lit, masks)).cast("array<bigint>"), lambda m: m.bitwiseXOR(F.col("fingerprint")))
    met = fingerprints.select("fingerprint", F.explode(ball).alias("value"))
    if radius % 2 == 0:  # any two members of a ball are within the radius, so each links to the smallest
        lowest = F.min("fingerprint").over(Window.partitionBy("value"))
        pairs = met.select(F.col("fingerprint").alias("a"), lowest.alias("b"))
    else:
        pairs = (met.withColumnRenamed("fingerprint", "a")
                 .join(met.withColumnRenamed("fingerprint", "b"), "value"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return pairs.where((F.col("a") > F.col("b")) & close).select("a", "b").distinct()


def _with_lowest(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Add the column ``m`` of ``lowest`` to the links of each ``a``.

    All links of a large class meet at its smallest member, so those of one ``a`` are dealt to several tasks.
    """
    parts = lowest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(_SPREAD)).cast("int")).join(parts, ["a", "part"]).drop("part")


def components(edges: DataFrame) -> DataFrame:
    """The smallest value reachable from each ``node`` of ``edges`` (``a`` > ``b``), as ``root``; roots have no row.

    Alternates two steps until nothing changes: every node points its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The rounds grow with the logarithm of a chain's length.  Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (_with_lowest(both.where("b > a"), lowest).select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = _with_lowest(edges, lowest)
        edges = cut_lineage(edges.select("a", F.col("m").alias("b"))
                            .unionByName(edges.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                            .distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate class of every document.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links of at most ``radius`` differing bits reach.  Rows
    with a repeated or null ``doc_id`` stay rows of their own; null ids never become a class id unless a
    class has no other.
    """
    prints = cut_lineage(docs.select("doc_id", shingle_simhash(shingle)("text").alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(classes, radius))
    rooted = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
