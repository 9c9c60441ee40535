"""Packing tokenized documents into as few fixed-length sequences as possible.

The packer follows minimum bin slack.  For each sequence it takes the longest piece left, finds by a
bitset of reachable sums which of the other lengths fill the sequence best, and removes that combination.
Pieces of one length are interchangeable, so it works on the number of pieces of each length, at most one
number per length up to the capacity, and uses a combination as often as the numbers allow.  The plan has
the same bounded size for any corpus; tasks then place the pieces by their rank within their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..io import cut_lineage
from .bpe import SPACES
from .executors import arrow_udf

# Runs of text without white space, less the plain word before a sign that some start with.
_CHUNKS = re.compile(rf"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[!-/:-@\[-`{{-~])|[^{SPACES}]+")
# A worker remembers the tokens of so many chunks, and of as many used before them.
_REMEMBERED = 300_000


class _ChunkTokenizer:
    """Token ids of texts, where each distinct chunk is tokenized once.

    The tokenizer drops white space, lower-cases and parts words from the signs after them.  So a word of the letters
    a to z needs none of its normalizing and splitting, only its merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        rows = [_CHUNKS.findall(t) for t in texts]
        used = set().union(*rows)
        if len(self._known) > _REMEMBERED:
            self._known, self._before = {}, self._known
        new = used - self._known.keys()
        again = {c: self._before[c] for c in new & self._before.keys()}
        self._known |= again
        new -= again.keys()
        plain = {c for c in new if c.isascii() and c.isalpha()}
        merge = self._tokenizer.model.tokenize
        for word in plain:
            self._known[word] = np.array([t.id for t in merge(word.lower())], "<u4").tobytes()
        new = list(new - plain)
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for chunk, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._known[chunk] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> _ChunkTokenizer:
    return _ChunkTokenizer(path)


_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def _runs(texts: list[str], characters: int = 1 << 20) -> Iterator[list[str]]:
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= characters:
            yield run
            run, size = [], 0
    if run:
        yield run


def token_pieces(path: str, end_id: int, capacity: int):
    """An Arrow UDF: the pieces of a text's token ids, ended by ``end_id`` and cut at ``capacity`` tokens."""

    @arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, end, step = _tokenizer(path), np.uint32(end_id).tobytes(), 4 * capacity
        for batch in texts:
            rows = []
            for run in _runs(batch.fill_null("").to_pylist()):
                for ids in tokenizer.ids(run):
                    ids += end
                    rows.append([(i, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at:at + step]))
                                 for i, at in enumerate(range(0, len(ids), step))])
            yield pa.array(rows, pa.list_(_PIECE))

    return pieces


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length together fill ``room`` best, by reachable sums held as bits of a number."""
    reached, steps = 1, []
    window = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & window
            left -= take
            take *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_rank, each, sequence, offset, repeats)``.

    Of the pieces of ``length``, those from ``first_rank`` on fill ``repeats`` sequences from number
    ``sequence`` on, ``each`` in every one, side by side from ``offset``.
    """
    counts, plan, used, sequence = dict(counts), [], dict.fromkeys(counts, 0), 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = _fullest({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(counts[n] // k for n, k in chosen.items()), 0
        for length, each in chosen.items():
            plan.append((length, used[length], each, sequence, offset, repeats))
            used[length] += each * repeats
            offset += each * length
            counts[length] -= each * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return plan


def _placement(plan: list[tuple[int, int, int, int, int, int]]):
    """An Arrow UDF: the sequence and offset of a piece from its length and its rank within that length."""
    table = np.array(sorted(plan), np.int64).reshape(-1, 6)
    firsts = {int(n): i for i, n in reversed(list(enumerate(table[:, 0])))}

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = np.empty(len(n), np.int64)
        for value in np.unique(n):
            low = firsts[int(value)]
            high = low + np.searchsorted(table[low:, 0], value, "right")
            mine = n == value
            row[mine] = low + np.searchsorted(table[low:high, 1], r[mine], "right") - 1
        _, first, each, sequence, offset, _ = table[row].T
        copy, slot = np.divmod(r - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + copy), pa.array(offset + slot * n)], ["sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose column ``length`` is from 1 to ``capacity``.

    Reads ``pieces`` three times, so pass a stored table.  ``order`` names columns that tell pieces apart;
    rows equal in them are placed in any order.  Only the number of pieces of each length, at most
    ``capacity`` rows, reaches the driver.
    """
    # Pieces of one length can be a third of all, so they are ranked in parts.
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    per_part = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order))
    ranked = (pieces.withColumn("_rank", rank - 1).join(per_part, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    place = _placement(plan_sequences(counts, capacity))
    return (ranked.withColumn("_place", place(F.col("length"), F.col("_rank").cast("bigint")))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_part", "_rank", "_before", "_place"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize ``text`` of ``docs`` and pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path, on every executor, of a BPE tokenizer file that lower-cases, drops white
    space and parts words from the signs after them.  Each document's ids end with ``end_id``; a null text
    has no other.  Only longer documents are cut, into pieces of ``capacity`` tokens and a rest.  Returns
    for each piece ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``.
    Sequences have no gaps.  Rows with a repeated or null ``doc_id`` are documents of their own.
    """
    pieces = docs.select("doc_id", F.inline(token_pieces(tokenizer, end_id, capacity)("text")))
    placed = pack(cut_lineage(pieces), capacity, ["doc_id", "piece", "ids_crc32"])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
