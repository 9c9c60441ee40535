"""What each quality filter removes in every order in which a set of filters could run.

Documents are reduced to counts of failure masks: which of the filters a document fails.  For each part of the corpus, these
counts become a decision diagram with one level for each filter and the documents' numbers on its nodes.  Exchanging two
neighbouring levels rebuilds only those two, and a series of such exchanges visits every order once.  In each order, the path
on which a document passes everything shows step by step what is kept and removed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .executors import send_package

Node = tuple  # (passing, failing, totals) above the last level, (totals,) below it


class Diagram:
    """Counts by failure mask as a diagram; ``order`` lists the filters from its top level down."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self._nodes: dict[Node, Node] = {}  # equal parts of the diagram are one node
        none = (0,) * len(next(iter(counts.values())))
        level = [self._unique((counts.get(mask, none),)) for mask in range(1 << filters)]
        for _ in range(filters):  # the highest bit belongs to the lowest level
            half = len(level) // 2
            level = [self._join(a, b) for a, b in zip(level[:half], level[half:])]
        self.root = level[0]

    def _unique(self, node: Node) -> Node:
        return self._nodes.setdefault(node, node)

    def _join(self, passing: Node, failing: Node) -> Node:
        return self._unique((passing, failing, tuple(a + b for a, b in zip(passing[-1], failing[-1]))))

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it."""
        done: dict[int, Node] = {}

        def rebuilt(node: Node, above: int) -> Node:
            if id(node) not in done:
                (a, b), join = node[:2], self._join
                done[id(node)] = (join(rebuilt(a, above - 1), rebuilt(b, above - 1)) if above
                                  else join(join(a[0], b[0]), join(a[1], b[1])))
            return done[id(node)]

        self.root = rebuilt(self.root, level)
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the totals it keeps and the totals it removes from what came to it."""
        node = self.root
        for filter_ in self.order:
            yield filter_, node[0][-1], node[1][-1]
            node = node[0]


def exchanges(n: int) -> Iterator[int]:
    """Positions whose exchange with the next one, one after another, visits all orders of ``n`` things."""
    if n < 2:
        return
    down = True  # the last thing moves through all places between two exchanges of the others
    for other in chain(exchanges(n - 1), [None]):
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if other is not None:
            yield other + down
        down = not down


_FIELDS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _audit_part(counts: dict[int, tuple[int, int, int]], names: Sequence[str]) -> Iterator[tuple]:
    """``filter_order``, ``step`` and the fields of every step of every order."""
    diagram = Diagram(counts, len(names))
    orders = [(tuple(diagram.order), list(diagram.steps()))]
    for level in exchanges(len(names)):
        diagram.swap(level)
        orders.append((tuple(diagram.order), list(diagram.steps())))
    failing = [sum(n for mask, (n, *_) in counts.items() if mask >> f & 1) for f in range(len(names))]
    only = [counts.get(1 << f, (0,))[0] for f in range(len(names))]
    share = [0] * len(names)
    for _, steps in orders:
        for f, _, removed in steps:
            share[f] += removed[0]
    for order, steps in orders:
        for step, (f, kept, (removed, good, toxic)) in enumerate(steps, 1):
            yield "".join(names[g] for g in order), step, kept[0], removed, failing[f] - removed, only[f], good, toxic, share[f]


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every step of every order of the filters ``names``, for each ``part`` of ``counts``.

    ``counts`` has ``part``, ``mask`` (bit i: fails filter i), and the numbers ``n``, ``good`` and ``toxic``, with one row for each part
    and mask at most.  The orders number n factorial, so this suits up to seven filters.
    """
    send_package()
    names = list(names)
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(_FIELDS)]

    def audit(part: pa.Table) -> pa.Table:
        masks = {r["mask"]: (r["n"], r["good"], r["toxic"]) for r in part.to_pylist()}
        value = part["part"][0].as_py()
        columns = zip(*[(value, *row) for row in _audit_part(masks, names)])
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "filter_order", "step", *_FIELDS])

    return counts.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{f} bigint" for f in _FIELDS))


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Sequence[Column], part: Column) -> DataFrame:
    """Documents by ``part`` and failure mask, with how many of them are labelled good and toxic.

    ``docs`` has ``doc_id`` and ``text`` and the columns that the ``filters`` read; each of these is true for a document that fails.  A
    last filter is added: a document fails it if its text is the same as that of any smaller ``doc_id``.  A null text is like an empty
    one; a document without an id neither fails that filter nor makes others fail.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``;
    where it repeats an id, one label of 1 is enough.

    Copies are counted by text and id before they meet, so no task gets the rows of a common text.
    """
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    rows = docs.select("doc_id", part.alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    kind = ["digest", "part", "mask", "good", "toxic"]
    ids = rows.join(known, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    named = F.col("doc_id").isNotNull()
    alike = ids.groupBy(*kind).agg(F.sum("n").alias("n"), F.sum(F.when(~named, F.col("n")).otherwise(0)).alias("unnamed"),
                                   F.min(F.when(named, F.struct("doc_id", "n"))).alias("first"))
    first = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = alike.withColumn("smallest", first).withColumn("passing", passing).select(
        "part", "good", "toxic", F.inline(F.array(F.struct("mask", F.col("passing").alias("n")),
                                                  F.struct((F.col("mask") + (1 << len(filters))).alias("mask"),
                                                           (F.col("n") - F.col("passing")).alias("n")))))
    return (split.where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]))
