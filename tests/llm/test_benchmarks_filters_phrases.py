"""Benchmark contamination, filter audits and phrases against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import contamination, filter_audit, phrases

WORDS = ["sun", "moon", "river", "stone", "cloud", "Tree", "lamp", "ROAD", "bread", "Éclair", "été", "名前", "7"]
DOCS = "doc_id bigint, text string, lang string, item_id string, n string, mask string, part string"  # the last four are extra columns
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def made_up(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    gaps = [" ", " ", " ", ", ", "\n", "\t", " -- "]
    texts = ["".join(w + rng.choice(gaps) for w in rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(n)]
    return [None, "", " \t\n", "...", "a", *texts, *texts[:6], "sun " * 300]


def frame(spark, texts, ids=None, langs=("en", "de", None)):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, langs[k % len(langs)], "x", "y", "z", "w") for k, (i, t) in enumerate(zip(ids, texts))], DOCS).repartition(3)


# Benchmark items in documents


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_contamination(docs, items, longest):
    windows = defaultdict(set)
    for item, text in items:
        words = item_words(text)
        n = min(longest, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item)
    for doc, text in docs:
        words, hit, found = item_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (window := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[window]
        yield doc, len(words), len(hit), sorted(str(f) for f in found if f is not None)


@pytest.mark.parametrize("longest", [4, 5, 10])
def test_contamination_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(contamination, "_PIECE", 60)  # so that texts are scanned in several pieces
    texts = made_up(60, longest)
    texts += [f"before. {t} after" for t in texts[5:25]]
    items = [(i, " ".join(item_words(t)[3:3 + k])) for i, (t, k) in enumerate(zip(texts[5:25], itertools.cycle([1, 2, 3, 5, 12, 20])))]
    items += [(3, "sun sun sun sun sun sun sun sun sun sun"), (None, texts[7]), (100, None), (101, "!?"), (2, items[2][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    ids = [None, 4, 4, *range(10, len(texts) + 7)]
    got = contamination.find_contamination(frame(spark, texts, ids), benchmark, longest).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_contamination(zip(ids, texts), items, longest)))


def test_contamination_of_and_by_nothing(spark):
    docs, benchmark = frame(spark, ["one two", None]), spark.createDataFrame([], "item_id bigint, text string")
    assert [r["n_hit"] for r in contamination.find_contamination(docs, benchmark).collect()] == [0, 0]
    assert contamination.find_contamination(docs.limit(0), frame(spark, ["one"]).withColumn("item_id", F.lit(1))).count() == 0


def test_contamination_is_removed(spark):
    benchmark = spark.createDataFrame([(1, "the quick brown fox"), (2, "fox jumps")], "item_id bigint, text string")
    texts = ["So: The quick, brown fox jumps! Over it.", "the quick brown", None, "quick fox jumps", "The quick brown fox"]
    cleaned = contamination.remove_contamination(frame(spark, texts), benchmark)
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {0: "So: Over it.", 1: texts[1], 2: None, 3: "quick ", 4: ""}
    kept = contamination.remove_contamination(frame(spark, texts), benchmark, whole_documents=True)
    assert {r["doc_id"] for r in kept.collect()} == {1, 2}


# Filters in every order


def test_exchanges_visit_every_order_once():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for i in filter_audit.exchanges(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(itertools.permutations(range(n)))


def test_filter_audit_equals_applying_the_filters(spark):
    texts = made_up(80, 5)
    ids = [None, None, 7, 7, *range(10, len(texts) + 6)]
    labels = [(i, i % 2, i % 3 % 2) for i in ids[4::2]] + [(12, 0, 1), (None, 1, 1), (7, None, 1)]
    filters = [F.char_length(F.coalesce("text", F.lit(""))) < 100, F.col("text").contains("moon")]
    counts = filter_audit.failure_counts(frame(spark, texts, ids), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
                                         filters, F.coalesce("lang", F.lit("")))
    got = sorted(map(tuple, filter_audit.audit_orders(counts, "xyz").collect()))

    first = {}
    for i, t in zip(ids, texts):
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    parts = defaultdict(list)
    for k, (i, t) in enumerate(zip(ids, texts)):
        t = t or ""
        fails = {f for f, hit in zip("xyz", [len(t) < 100, "moon" in t, i is not None and i > first[t]]) if hit}
        own = [row for row in labels if i is not None and row[0] == i]
        parts[("en", "de", "")[k % 3]].append((fails, any(r[1] == 1 for r in own), any(r[2] == 1 for r in own)))
    expected = []
    for part, rows in parts.items():
        share, steps = Counter(), []
        for order in itertools.permutations("xyz"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                share[f] += len(gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), sum(f in r[0] for r in rows) - len(gone),
                                  sum(r[0] == {f} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone))))
        expected += [(*row, share[f]) for f, row in steps]
    assert got == sorted(expected)
    assert filter_audit.audit_orders(counts.limit(0), "xyz").count() == 0


# Phrases


def brute_phrases(rows, least, longest, best):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covering = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covering[p[i:i + k]] = max(covering[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            if not covering[p] or 100 * covering[p] < 50 * a:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("longest", [2, 3])
def test_phrases_equal_brute_force(spark, monkeypatch, longest):
    texts = made_up(150, longest) + ["x\x00y  \x1cz. x\x00y \x1cz"] * 3
    docs = frame(spark, texts)
    got = phrases.mine_phrases(docs, least=3, longest=longest, best=40).collect()
    langs = ("en", "de", None)
    assert sorted(map(tuple, got)) == sorted(brute_phrases([(t, langs[k % 3]) for k, t in enumerate(texts)], 3, longest, 40))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_trie_keeps_every_count_when_it_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "_BURST", 8)
    rng, trie, expected, left = np.random.default_rng(1), phrases.PhraseTrie(), Counter(), Counter()
    for _ in range(50):
        keys, counts = np.unique(rng.zipf(1.3, 40) % 500, return_counts=True)
        trie.add(keys, counts)
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
        for run, n in trie.spill(keep=60):
            assert (np.diff(run) > 0).all()
            left.update(dict(zip(run.tolist(), n.tolist())))
        assert trie.entries <= 60
    assert len(trie.leaves) > 4
    for run, n in trie.spill(keep=0):
        left.update(dict(zip(run.tolist(), n.tolist())))
    assert left == expected


def test_long_texts_are_counted_in_runs(monkeypatch):
    monkeypatch.setattr(phrases, "_RUN_BYTES", 50)
    monkeypatch.setattr(phrases, "_HELD_WORDS", 5)  # a new vocabulary after every run
    rng, text = random.Random(3), []
    text = " ".join(rng.choices(["ab", "cd", "e", "f.", "gh", "i"], k=2000))
    counter = phrases._Counter(np.full(phrases._BITMAP_BITS // 8, 255, np.uint8), 3, parts=7)
    found = Counter()
    for columns in itertools.chain(counter.read([text, None, "ab cd"]), counter.leave(True)):
        for lines, numbers in zip(columns[1].to_pylist(), columns[2].to_pylist()):
            found.update(dict(zip(lines.split("\n"), np.frombuffer(numbers, "<i4").tolist())))
    expected = Counter()
    for piece in [*text.split("."), "ab cd"]:
        words = piece.split()
        for k in (2, 3):
            expected.update(" ".join(p) for p in zip(*[words[i:] for i in range(k)]))
    assert found == expected
