"""Phrases whose words belong together, mined from all documents of each language.

A phrase of several words scores high if it occurs far more often than its parts would meet by chance.  Counting works in
three steps:

1. Words are counted.  No phrase can be frequent if one of its words is not, so rare words end a phrase from here on.
   Tasks know the frequent words by a bitmap of fixed size; a rare word that it lets through costs a little work, nothing else.
2. Every task counts the phrases that start at each word in a trie over word ids, whose leaves are hash tables for whole ranges
   of prefixes.  A table that grows too large bursts into two.  When the task holds too many entries, its largest subtrees leave
   it as sorted runs.
3. The runs are cut into parts by the phrases' first two words, and each part is merged from all tasks.

Everything after the counts is a matter of joins between frequent phrases and their parts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..io import cut_lineage
from .arrays import mix
from .executors import send_package

BREAKS = ".,;:!?\n\x0b\x0c\r"  # end a piece of text; phrases lie within pieces
_WORD_GAP = r"[ \t.,;:!?\x0A-\x0D]+"
_BITMAP_BITS = 1 << 26
_BURST = 1 << 14
_HELD_ENTRIES = 600_000
_HELD_WORDS = 300_000
_RUN_BYTES = 1 << 20
_WORDS_A_PART = 500_000


class _Ids(dict):
    """Ids for the words of one task, from 1; rare words and breaks have id 0."""

    def __init__(self, frequent: np.ndarray):
        super().__init__({b".": 0})
        self.frequent = frequent
        self.words: list[bytes] = [b""]
        self.hashes: list[int] = [0]

    def __missing__(self, word: bytes) -> int:
        hashed = xxh64_intdigest(word, 42)
        bit = hashed % _BITMAP_BITS
        known = self.frequent[bit >> 3] >> (bit & 7) & 1
        self[word] = found = len(self.words) if known else 0
        if known:
            self.words.append(word)
            self.hashes.append(hashed)
        return found


class PhraseTrie:
    """Counts of keys, each the ids of up to ``longest`` words packed in one number, first word highest.

    Leaf i holds the keys from ``starts[i]`` up to the next start, so the keys of a prefix are neighbours.
    """

    def __init__(self) -> None:
        self.starts = np.zeros(1, np.int64)
        self.leaves: list[dict[int, int]] = [{}]
        self.entries = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add ``counts`` to the sorted, distinct ``keys``."""
        cuts = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        every, times, full = keys.tolist(), counts.tolist(), []
        for i, leaf in enumerate(self.leaves):
            if cuts[i] == cuts[i + 1]:
                continue
            before = len(leaf)
            for key, n in zip(every[cuts[i]:cuts[i + 1]], times[cuts[i]:cuts[i + 1]]):
                leaf[key] = leaf.get(key, 0) + n
            self.entries += len(leaf) - before
            if len(leaf) > _BURST:
                full.append(i)
        for i in reversed(full):
            self._burst(i)

    def _burst(self, i: int) -> None:
        """Split a leaf at its middle key."""
        ordered = sorted(self.leaves[i].items())
        half = len(ordered) // 2
        self.leaves[i:i + 1] = [dict(ordered[:half]), dict(ordered[half:])]
        self.starts = np.insert(self.starts, i + 1, ordered[half][0])

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest leaves as sorted keys and counts until at most ``keep`` entries stay."""
        for i in sorted(range(len(self.leaves)), key=lambda i: -len(self.leaves[i])):
            if self.entries <= keep:
                return
            leaf, self.leaves[i] = self.leaves[i], {}
            self.entries -= len(leaf)
            if leaf:
                keys = np.fromiter(leaf.keys(), np.int64, len(leaf))
                order = np.argsort(keys)
                yield keys[order], np.fromiter(leaf.values(), np.int64, len(leaf))[order]


_TO_TOKENS = bytes.maketrans((string.ascii_uppercase + BREAKS + "\t").encode(),
                             (string.ascii_lowercase + "\n" * len(BREAKS) + " ").encode())


class _Counter:
    """Counts the phrases of one language within one task."""

    def __init__(self, frequent: np.ndarray, longest: int, parts: int):
        self.frequent, self.longest, self.parts, self.bits = frequent, longest, parts, 63 // longest
        self.ids, self.trie = _Ids(frequent), PhraseTrie()

    def read(self, texts: list[str | None]) -> Iterator[list[pa.Array]]:
        """Count the phrases of ``texts``; yields what leaves the trie meanwhile."""
        data = "".join(f"{t}\n" for t in texts if t).encode().translate(_TO_TOKENS).replace(b"\n", b" . ")
        start, tail = 0, []
        while start < len(data):
            end = data.find(b" ", start + _RUN_BYTES)
            end = len(data) if end < 0 else end
            tokens = tail + data[start:end].split()
            ids = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
            ready = max(len(ids) - self.longest + 1, 0)  # later words wait for those that follow them; a break ends the last text
            self._count(ids, ready)
            start, tail = end, tokens[ready:]
            yield from self.leave()

    def _count(self, ids: np.ndarray, starts: int) -> None:
        """Count the longest run of frequent words from each of the first ``starts`` places, if it has two words or more."""
        keys, going = np.zeros(starts, np.int64), np.ones(starts, bool)
        for k in range(self.longest):
            word = ids[k:k + starts]
            going = going & (word > 0)
            keys = keys << self.bits | np.where(going, word, 0)
        second = self.bits * (self.longest - 2)
        self.trie.add(*np.unique(keys[keys >> second & (1 << self.bits) - 1 > 0], return_counts=True))

    def leave(self, all_of_it: bool = False) -> Iterator[list[pa.Array]]:
        """When too much is held: the largest subtrees' phrases and counts, cut into parts."""
        renew = all_of_it or len(self.ids) > _HELD_WORDS
        if renew or self.trie.entries > _HELD_ENTRIES:
            runs = list(self.trie.spill(0 if renew else _HELD_ENTRIES // 2))
            if runs:
                keys, counts = (np.concatenate(x) for x in zip(*runs))
                order = np.argsort(keys, kind="stable")
                yield from self._parts(keys[order], counts[order])
        if renew:
            self.ids, self.trie = _Ids(self.frequent), PhraseTrie()

    def _parts(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[list[pa.Array]]:
        """For each length, rows of a part's number, its phrases as lines and their counts as 32-bit numbers.

        A phrase of ``n`` words counts as often as all that begin with it.  The part follows from the first two words; the phrases
        of a very common pair are spread over a 64th of the parts by their last word.
        """
        mask = (1 << self.bits) - 1
        words, hashes = pa.array(self.ids.words, pa.binary()).cast(pa.string()), np.array(self.ids.hashes, np.uint64)
        for n in range(2, self.longest + 1):
            heads = keys >> self.bits * (self.longest - n)
            whole = heads & mask > 0
            heads, held = heads[whole], counts[whole]
            if not len(heads):
                return
            first = np.flatnonzero(np.diff(heads, prepend=-1))
            heads, totals = heads[first], np.add.reduceat(held, first)
            ids = [heads >> self.bits * (n - 1 - k) & mask for k in range(n)]
            spread = hashes[ids[-1]] % np.uint64(self.parts // 64 + 1)
            part = ((mix(hashes[ids[0]] * np.uint64(3) + hashes[ids[1]]) + spread) % np.uint64(self.parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, totals = part[order], totals[order]
            phrases = pc.binary_join_element_wise(*[words.take(pa.array(x[order])) for x in ids], " ")
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).astype(np.int32)
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), phrases), "\n")
            numbers = pa.Array.from_buffers(pa.binary(), len(lines), [None, pa.py_buffer(cuts * 4), pa.py_buffer(totals.astype("<i4"))])
            yield [pa.array(part[cuts[:-1]]), lines, numbers]


def count_phrases(docs: DataFrame, frequent: bytes, longest: int, least: int, parts: int) -> DataFrame:
    """Phrases of 2 to ``longest`` words of the bitmap ``frequent`` that occur ``least`` times or more: ``lang``, ``phrase``, ``f``.

    ``parts`` is the number of parts in which the runs of each language are merged, each within one task.
    """
    send_package()
    if longest not in (2, 3):
        raise ValueError("phrases have 2 or 3 words")  # the ids of more would not fit one number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _Counter] = {}
        bits = np.frombuffer(frequent, np.uint8)

        def rows(lang: str, runs: Iterator[list[pa.Array]]) -> Iterator[pa.RecordBatch]:
            for columns in runs:
                yield pa.record_batch([pa.repeat(lang, len(columns[0])), *columns], ["lang", "part", "phrases", "counts"])

        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counter = counters.setdefault(lang, _Counter(bits, longest, parts))
                for start in range(0, len(texts), 256):
                    yield from rows(lang, counter.read(texts[start:start + 256].to_pylist()))
            while len(counters) > 1 and sum(c.trie.entries for c in counters.values()) > _HELD_ENTRIES:
                largest = max(counters, key=lambda x: counters[x].trie.entries)
                yield from rows(largest, counters.pop(largest).leave(True))
        for lang in counters:
            yield from rows(lang, counters[lang].leave(True))

    def merge(part: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(part["phrases"], "\n"))
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), "<i4").astype(np.int64)
        sums = pa.table({"phrase": phrases, "n": counts}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        sums = sums.filter(pc.greater_equal(sums["n_sum"], least))
        return pa.table([pa.repeat(part["lang"][0], len(sums)).cast(pa.string()), sums["phrase"], sums["n_sum"]], ["lang", "phrase", "f"])

    runs = docs.select("lang", "text").mapInArrow(count, "lang string, part int, phrases string, counts binary")
    return runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, f bigint")


def _bitmap(words: DataFrame) -> bytes:
    """One bit for the hash of each ``word``, ``_BITMAP_BITS`` in all."""
    bit = F.pmod(F.xxhash64("word"), F.lit(_BITMAP_BITS)) + 1  # Spark's bitmaps count from 1
    parts = (words.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())  # at most 8 MB
    size = (1 << 15) // 8
    whole = bytearray(_BITMAP_BITS // 8)
    for part, bits in parts:
        whole[(part - 1) * size:part * size] = bits
    return bytes(whole)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mine_phrases(docs: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases by how much more often their words meet than by chance.

    ``docs`` has ``text`` and ``lang``; null languages are ``und``, null texts are empty.  A-Z count as lower case.  A phrase of 2 to
    ``longest`` words needs ``least`` occurrences (``a``).  Cut in two parts that occur ``l`` and ``r`` times, it scores
    1000000 * a * a / (l * r), rounded down; its lowest-scoring cut counts, and of equal ones the first.  A phrase is left out if a
    longer frequent one around it has at least ``covered_percent`` of its occurrences.  ``n`` is the number of words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = cut_lineage(docs.select("lang", F.explode(F.split(_lower(F.col("text")), _WORD_GAP)).alias("word")).where("word <> ''")
                        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("f")))
    common = words.where(F.col("f") >= least)
    total = words.agg(F.sum("f")).first()[0] or 0
    found = cut_lineage(count_phrases(docs, _bitmap(common), longest, least, parts=total // _WORDS_A_PART + 16))
    parts = found.unionByName(common.withColumnRenamed("word", "phrase"))
    length = F.size(F.split("phrase", " "))

    pieces = F.split("phrase", " ")
    cut = F.transform(F.sequence(F.lit(1), length - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(pieces, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(pieces, k + 1, length - k), " ").alias("right")))
    cuts = (found.select("lang", "phrase", F.col("f").alias("a"), F.inline(cut))
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    # Exact in 38 digits: a has up to 15, l and r up to 18.
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) as decimal(38,0)) "
                   "div cast(cast(l as decimal(18,0)) * cast(r as decimal(18,0)) as decimal(38,0))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda n: F.transform(
        F.sequence(F.lit(1), length - n + 1), lambda i: F.array_join(F.slice(pieces, i, n), " "))))
    covered = (found.where(length > 2).select("lang", F.explode(inner).alias("phrase"), "f")
               .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    free = (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
