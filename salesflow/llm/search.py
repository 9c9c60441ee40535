"""Exact top-k search by BM25 for queries as long as whole documents, over sharded indexes with block maxima.

Documents are dealt to shards of bounded size.  A shard places similar documents side by side and cuts them into
blocks, and keeps for each term that many of its documents have the largest score that it gives any document of a block
(block-max WAND with blocks that all terms share).  A query first adds up the postings of its other terms.  Blocks where
that and the maxima together stay under the query's ``k``-th best score so far are skipped.  In the others, the common
terms are added by a matrix product in single precision.  Documents that may be among the best by these scores are then
scored anew in double precision, always in the same order, so equal documents have equal scores.

A query starts with the ``k``-th best score that it reaches in a few shards, the pilots, which it passes one after the
other.  At most ``k - 1`` of their documents lie over that, so few in any other shard do, and nothing is lost.  Term weights
use the statistics of all documents, so the shards' lists merge into exactly the list that one index would give.

Queries are stored in the shared folder, and each shard reads them from there a batch at a time.  A task holds one
shard and one batch of queries, however many queries there are.  The folder is reached through ``pyarrow.fs``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..io import cut_lineage, run_folder, write_table
from .arrays import Words, slices
from .executors import arrow_udf, send_package

K1, B = 1.2, 0.75
_COMMON = 16  # a term is common if one in so many documents of the shard has it
_TOGETHER = 64  # queries scored at once
_POSTINGS = 1 << 20  # looked up at once, unless one query or document has more
_ROUNDING = 1e-3  # well over the relative error of sums in single precision
_BLOCK = 64  # documents
_PILOTS = 8  # shards at most, and no more than one in so many
_SKETCH = 256  # numbers that stand for a document when similar ones are put side by side


def _bags(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text: their rows, hashes and counts, and the number of words of each text."""
    words = Words(data, offsets)
    term = words.hashes()
    order = np.lexsort((term, words.row))
    row, term = words.row[order], term[order]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(term, prepend=np.uint64(0)) != 0) | (np.arange(len(row)) == 0))
    return row[first], term[first], np.diff(first, append=len(row)), np.bincount(words.row, minlength=words.rows)


def term_counts(text: str) -> Column:
    """Each text's distinct ``terms`` (hashes), their ``counts`` and its number of ``words``.  Null counts as empty."""

    @arrow_udf("struct<terms: array<bigint>, counts: array<int>, words: bigint>")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            ends, terms, counts, words = [np.zeros(1, np.int64)], [], [], []
            for part in slices(batch):
                row, term, count, length = _bags(*part)
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(row, minlength=len(length))))
                terms.append(term.view(np.int64))
                counts.append(count.astype(np.int32))
                words.append(length)
            end = np.concatenate(ends).astype(np.int32)
            flat = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (terms, counts, words)]
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(end, flat[0]),
                                              pa.ListArray.from_arrays(end, flat[1].astype(np.int32)), pa.array(flat[2])],
                                             ["terms", "counts", "words"])

    return counted(text)


def document_frequencies(bags: DataFrame) -> DataFrame:
    """In how many documents each ``term`` occurs, as ``df``.  Tasks count a batch at a time before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n.astype(np.int64))], ["term", "df"])

    return bags.select("terms").mapInArrow(counted, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))


def _side_by_side(matrix: np.ndarray, least: int) -> np.ndarray:
    """An order of the columns of ``matrix`` that keeps similar ones together.

    The columns are halved along the direction in which they differ most, and so are the halves, down to ``least``.
    """
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1e-9)
    start = np.random.default_rng(0).standard_normal(len(matrix)).astype(np.float32)
    parts, done = [np.arange(matrix.shape[1])], [np.empty(0, np.int64)]
    while parts:
        part = parts.pop()
        if len(part) <= least:
            done.append(part)
            continue
        columns = matrix[:, part]
        columns -= columns.mean(1, keepdims=True)
        direction = start
        for _ in range(6):
            direction = columns @ (direction @ columns)
            direction /= max(1e-12, np.linalg.norm(direction))
        part = part[np.argsort(direction @ columns, kind="stable")]
        half = -(-len(part) // least) // 2 * least
        parts += [part[half:], part[:half]]
    return np.concatenate(done)


class _Shard:
    """The documents of one shard, similar ones in the same block, with their terms and each term's block maxima."""

    def __init__(self, docs: pa.Table, mean_words: float):
        ids, words = docs.column("doc_id").to_numpy(), docs.column("words").to_numpy()
        lists = docs.column("terms").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        self.terms, term = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        count = docs.column("counts").combine_chunks().flatten().to_numpy()
        doc = np.repeat(np.arange(len(ids)), size)
        impact = count * (K1 + 1) / (count + K1 * (1 - B + B * words[doc] / mean_words))
        common = np.bincount(term, minlength=len(self.terms)) * _COMMON > len(ids)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        matrix = np.zeros((np.count_nonzero(common), len(ids)), np.float32)
        mine = common[term]
        matrix[self.column[term[mine]], doc[mine]] = impact[mine]

        # Terms are added up in few columns to compare documents.  A term of one document says nothing about others.
        shared = np.flatnonzero((np.bincount(term, minlength=1) > 1)[term])
        sketch = np.bincount(doc[shared] * _SKETCH + term[shared] % _SKETCH, impact[shared], len(ids) * _SKETCH).reshape(-1, _SKETCH).T
        order = _side_by_side(sketch.astype(np.float32), _BLOCK)
        at = _ranges((np.cumsum(size) - size)[order], np.cumsum(size)[order])
        self.ids = ids[order]
        row, term, impact = np.repeat(np.arange(len(ids)), size[order]), term[at], impact[at]
        by_key = np.argsort(row * len(self.terms) + term, kind="stable")
        self.key, self.impact = (row * len(self.terms) + term)[by_key], impact[by_key]  # of each term of each document
        self.blocks = -(-len(ids) // _BLOCK)
        self.matrix = np.zeros((self.blocks, len(matrix), _BLOCK), np.float32)
        for block in range(self.blocks):
            mine = order[block * _BLOCK:(block + 1) * _BLOCK]
            self.matrix[block, :, :len(mine)] = matrix[:, mine]
        self.peaks = self.matrix.max(2).T
        # The postings of the other terms, one term after the other.
        rare = np.flatnonzero(~common[term])
        by_term = rare[np.argsort(term[rare], kind="stable")]
        self.found_in, self.found_impact = row[by_term].astype(np.int32), impact[by_term].astype(np.float32)
        self.found_end = np.cumsum(np.bincount(term[rare], minlength=len(self.terms)))
        self.found_start = np.append(0, self.found_end)[:len(self.terms)]
        self.asked_blocks = self.read_blocks = 0  # how many blocks queries could have read, and did

    def top(self, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` documents with any term of each query, best first and equal scores by smaller id.

        Query i has the terms from ``ends[i]`` to ``ends[i + 1]`` and needs no documents with scores under ``least[i]``.
        Returns the query, document id and score of each hit.
        """
        place = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = np.flatnonzero(self.terms[place] == terms) if len(self.terms) else np.empty(0, np.int64)
        query, term, weight = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[known], place[known], weights[known]
        cut = np.searchsorted(query, np.arange(len(ends)))
        listed = np.append(0, np.cumsum(self.found_end[term] - self.found_start[term]))[cut]
        hits, at = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
        while at < len(ends) - 1:
            end = min(at + _TOGETHER, max(at + 1, int(np.searchsorted(listed, listed[at] + _POSTINGS, "right")) - 1), len(ends) - 1)
            part = slice(cut[at], cut[end])
            row, doc, score = self._best(query[part] - at, term[part], weight[part], least[at:end], k)
            hits.append((row + at, self.ids[doc], score))
            at = end
        return tuple(np.concatenate(x) for x in zip(*hits))

    def _best(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, width, common = len(least), self.blocks * _BLOCK, self.column[term] >= 0
        asked = np.zeros((rows, self.matrix.shape[1]), np.float32)
        asked[row[common], self.column[term[common]]] = weight[common]
        start, size = self.found_start[term[~common]], (self.found_end - self.found_start)[term[~common]]
        at = _ranges(start, start + size)
        rough = np.bincount(np.repeat(row[~common] * width, size) + self.found_in.take(at),
                            self.found_impact.take(at) * np.repeat(weight[~common].astype(np.float32), size), rows * width)
        rough = rough.astype(float, copy=False).reshape(rows, self.blocks, _BLOCK)  # whole numbers if nothing was found
        enough = least * (1 - _ROUNDING)
        most = rough.max(2) + asked @ self.peaks
        needed = (most > 0) & (most >= enough[:, None])
        self.asked_blocks += needed.size
        self.read_blocks += np.count_nonzero(needed)
        for block in np.flatnonzero(needed.any(0)):
            mine = np.flatnonzero(needed[:, block])
            rough[mine, block] += asked[mine] @ self.matrix[block]
        rough = rough.reshape(rows, width)
        many = np.flatnonzero(np.count_nonzero(rough >= enough[:, None], axis=1) > 2 * k)
        if len(many):
            enough[many] = np.maximum(enough[many], np.partition(rough[many], width - k, axis=1)[:, width - k] * (1 - _ROUNDING) ** 2)
        query, doc = np.nonzero((rough > 0) & (rough >= enough[:, None]))
        cut, end, score = np.searchsorted(query, np.arange(rows + 1)), np.searchsorted(row, np.arange(rows + 1)), np.empty(len(doc))
        for i in np.flatnonzero(np.diff(cut)):
            mine = slice(end[i], end[i + 1])
            score[cut[i]:cut[i + 1]] = self._scores(term[mine], weight[mine], doc[cut[i]:cut[i + 1]])
        order = np.lexsort((self.ids[doc], -score, query))
        query, doc, score = query[order], doc[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], doc[best], score[best]

    def _scores(self, term: np.ndarray, weight: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The full score that a query gives each document, added up in the order of the query's terms."""
        score, step = np.empty(len(doc)), max(1, _POSTINGS // max(1, len(term)))
        for done in range(0, len(doc), step):
            key = doc[done:done + step, None] * len(self.terms) + term
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            found, mine = np.nonzero(self.key.take(at) == key)
            score[done:done + step] = np.bincount(found, self.impact.take(at[found, mine]) * weight[mine], len(key))
        return score


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after the other."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)


def _stored(folder: str, rows: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of a folder of Parquet files, some at a time."""
    store, base = fs.FileSystem.from_uri(folder)
    for info in store.get_file_info(fs.FileSelector(base, allow_not_found=True)):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(rows, columns=columns)


def _answers(shard: _Shard, block: pa.RecordBatch, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lists = block.column("terms")
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
    return shard.top(ends, lists.flatten().to_numpy(), block.column("weights").flatten().to_numpy(), least, k)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, each of at least ``rows`` rows but for the last."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _lists(rows: int, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> pa.ListArray:
    """The hits of each query, which stand one query after the other."""
    hits = pa.StructArray.from_arrays([pa.array(-score), pa.array(doc)], ["lost", "doc_id"])
    return pa.ListArray.from_arrays(np.searchsorted(query, np.arange(rows + 1)).astype(np.int32), hits)


def top_documents(bags: DataFrame, queries: DataFrame, mean_words: float, k: int, shards: int, queries_per_block: int = 4096) -> DataFrame:
    """The best ``k`` documents of ``bags`` for each query: ``query_id`` and ``hits``, best first.

    ``bags`` has ``doc_id``, ``terms``, ``counts`` and ``words``; ``queries`` has ``query_id``, ``terms`` (each once) and
    ``weights`` over 0.  Every shard reads all queries, ``queries_per_block`` at a time.  Equal scores are ordered by the
    smaller ``doc_id``.
    """
    send_package()
    spark = bags.sparkSession
    pilot, folder = run_folder(spark, "pilot"), run_folder(spark, "queries")
    pilots = max(1, min(_PILOTS, shards // _PILOTS))
    shard_of = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    dealt = bags.select(shard_of.alias("shard"), "doc_id", "terms", "counts", "words")
    dealt.where(F.col("shard") < pilots).repartition("shard").write.partitionBy("shard").parquet(pilot)
    hit_lists = "hits array<struct<lost: double, doc_id: bigint>>"

    def start(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the best hits in the pilot shards and the ``k``-th best score, 0 if fewer documents answer there."""
        for block in _gathered(blocks, queries_per_block):
            least = np.zeros(len(block))
            query, doc, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            for number in range(pilots):
                docs = list(_stored(f"{pilot}/shard={number}", 1024, ["doc_id", "terms", "counts", "words"]))
                if not docs:
                    continue
                found = _answers(_Shard(pa.Table.from_batches(docs), mean_words), block, least, k)
                query, doc, score = (np.concatenate(x) for x in zip((query, doc, score), found))
                order = np.lexsort((doc, -score, query))
                place = np.arange(len(query)) - np.searchsorted(query[order], query[order])
                last = order[place == k - 1]
                least[query[last]] = score[last]
                query, doc, score = (x[order[place < k]] for x in (query, doc, score))
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in ("query_id", "terms", "weights")), pa.array(least),
                                              _lists(len(block), query, doc, score)], ["query_id", "terms", "weights", "least", "hits"])

    write_table(queries.select("query_id", "terms", "weights")
                .mapInArrow(start, f"query_id bigint, terms array<bigint>, weights array<double>, least double, {hit_lists}"), folder)

    def search(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(pa.Table.from_batches(docs), mean_words)
        for block in _stored(folder, queries_per_block, ["query_id", "terms", "weights", "least"]):
            hits = _lists(len(block), *_answers(shard, block, block.column("least").to_numpy(), k))
            asked = pa.array(np.flatnonzero(hits.value_lengths()))
            yield pa.RecordBatch.from_arrays([block.column("query_id").take(asked), hits.take(asked)], ["query_id", "hits"])

    found = (dealt.where(F.col("shard") >= pilots).groupBy("shard").applyInArrow(search, f"query_id bigint, {hit_lists}")
             .union(spark.read.schema(f"query_id bigint, {hit_lists}").parquet(folder).where(F.size("hits") > 0)))
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    best = F.transform(merged, lambda h: F.struct(h["doc_id"].alias("doc_id"), (-h["lost"]).alias("score")))
    return found.groupBy("query_id").agg(best.alias("hits"))


def similar(docs: DataFrame, asked: Column, k: int = 10, terms_per_shard: int = 1 << 20) -> DataFrame:
    """For each of ``docs`` where ``asked`` holds, the ``k`` documents that answer it best, itself included.

    A document's query is made of all terms of its text that another document has too, each weighed by its inverse
    document frequency.  Returns ``doc_id`` and ``hits``, an array of ``doc_id`` and ``score``, best first; a document
    without such terms has no hits.  Rows without ``doc_id`` are left out; rows that repeat an id are found as often as
    they occur, and the one with the fewest words asks (of these, the one with the smallest list of terms).

    ``terms_per_shard`` bounds the memory of a task: about how many distinct terms its documents have, added up.
    """
    counted = docs.where("doc_id is not null").select("doc_id", asked.alias("asked"), term_counts("text").alias("bag"))
    bags = cut_lineage(counted.select("doc_id", "asked", "bag.*"))
    total = bags.agg(F.count(F.lit(1)).alias("n"), F.avg("words").alias("words"), F.sum(F.size("terms")).alias("terms")).first()
    n = total["n"]
    inverse = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    own = bags.where("asked").groupBy("doc_id").agg(F.min(F.struct("words", "terms")).alias("bag")).select("doc_id", "bag.terms")
    weighed = (own.select("doc_id", F.explode("terms").alias("term"))
               .join(document_frequencies(bags).where("df > 1"), "term")
               .select("doc_id", F.struct("term", inverse.alias("weight")).alias("t")))
    queries = (weighed.groupBy(F.col("doc_id").alias("query_id")).agg(F.sort_array(F.collect_list("t")).alias("t"))
               .select("query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))
    found = top_documents(bags, queries, total["words"] or 1.0, k, max(1, -(-(total["terms"] or 0) // terms_per_shard)))
    return (own.select("doc_id").join(found, F.col("doc_id") == F.col("query_id"), "left")
            .select("doc_id", F.coalesce("hits", F.array().cast("array<struct<doc_id: bigint, score: double>>")).alias("hits")))
