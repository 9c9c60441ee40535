"""SimHash fingerprints of documents, and the search for all fingerprints within a number of bits.

Every pair of neighbouring words is a term.  Its hash votes on 256 bits, for a bit where the hash has a
one and against it where it has a zero, and its vote weighs as much as the pair is long, since long
words say more about a text than short ones.  Texts that share most of their pairs differ in few bits.

``near_fingerprints`` finds fingerprints within ``radius`` bits by permuted block tables: the bits are
cut into blocks, and one table is kept for each choice of blocks that can be free of differences, keyed
by exactly those blocks.  Two fingerprints within the radius agree on the key of at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import Words, mix, slices
from .executors import arrow_udf

BITS = 256
# Radius for copies with small edits.  Of texts of 200 to 400 words with one word replaced, 92 % lie within 15 bits and
# 39 % within 7; of those of 100 to 200 words, 75 % and 19 %.  The block tables allow no larger radius.
EDITED_COPY_BITS = 15
_WORDS = BITS // 64
_UNITS = BITS // 16
_BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1) * 2.0 - 1


def _votes(data: bytes, offsets: np.ndarray) -> np.ndarray:
    words = Words(data, offsets)
    hashes, last = words.hashes(), len(words.start) - 1
    paired = np.zeros(len(hashes), bool)
    paired[:-1] = words.row[1:] == words.row[:-1]
    alone = ~paired
    alone[1:] &= ~paired[:-1]  # the only word of a text is a term by itself
    first = np.flatnonzero(paired | alone)
    second = np.where(paired[first], np.minimum(first + 1, last), first)
    terms = mix(hashes[first] * np.uint64(3) + hashes[second])
    weights = (words.end[first] - words.start[first] + words.end[second] - words.start[second]).astype(float)
    at = words.row[first] * 256
    votes = np.empty((words.rows, BITS))
    for part in range(_WORDS):
        code = mix(terms + np.uint64((part + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        for byte in range(8):
            value = ((code >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.int64)
            sums = np.bincount(at + value, weights, words.rows * 256).reshape(words.rows, 256)
            votes[:, part * 64 + byte * 8:part * 64 + byte * 8 + 8] = sums @ _BIT_OF_BYTE
    return votes


def simhash(text: Column | str) -> Column:
    """The fingerprint of each text as four 64-bit numbers.  Null and wordless texts give zeros."""

    @arrow_udf("array<bigint>")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [np.packbits(_votes(*part) > 0, axis=1, bitorder="little").view(np.int64) for part in slices(batch)]
            flat = np.concatenate(found).reshape(-1) if found else np.empty(0, np.int64)
            yield pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, _WORDS, dtype=np.int32), flat)

    return fingerprint(text)


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as 64 lowercase hexadecimal digits."""
    return F.concat(*[F.lower(F.lpad(F.hex(fingerprint[i]), 16, "0")) for i in range(_WORDS)])


def differing_bits(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, _WORDS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def _block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key for each table: its number and the 16-bit units of the blocks that must be equal."""
    cut = [range(b * _UNITS // blocks, (b + 1) * _UNITS // blocks) for b in range(blocks)]
    unit = [F.shiftrightunsigned(fingerprint[u // 4], 16 * (u % 4)).bitwiseAND(F.lit(0xFFFF)) for u in range(_UNITS)]
    return F.array(*[
        F.xxhash64(F.lit(table), *[unit[u] for b in kept for u in cut[b]])
        for table, kept in enumerate(combinations(range(blocks), blocks - radius))
    ])


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 7,
                      blocks: int | None = None) -> DataFrame:
    """Every fingerprint of ``fingerprints`` within ``radius`` bits of one of ``queries``.

    Both inputs have a column ``fingerprint``; nulls match nothing, repeated fingerprints count once.
    Returns ``fingerprint`` (of the query), ``near`` and ``bits``, one row for each pair, equal ones
    included.  ``blocks`` (``radius + 1`` by default, 16 at most) trades more tables for longer keys.
    """
    blocks = blocks or radius + 1
    if not radius < blocks <= _UNITS:
        raise ValueError(f"blocks must be over the radius and at most {_UNITS}")

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.posexplode(_block_keys(F.col(name), radius, blocks)).alias(f"{name}_table", "key"))

    left, right = tables(queries, "fingerprint"), tables(fingerprints, "near")
    a, b = F.col("fingerprint"), F.col("near")
    # A pair can meet in several tables; only the first of them reports it.
    first = F.array_position(F.zip_with(_block_keys(a, radius, blocks), _block_keys(b, radius, blocks),
                                        lambda x, y: x == y), True) - 1
    return (left.join(right, "key")
            .where((differing_bits(a, b) <= radius) & (first == F.col("fingerprint_table")))
            .select("fingerprint", "near", differing_bits(a, b).alias("bits")))
