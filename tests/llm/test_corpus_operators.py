"""The corpus operators against brute force, a reference tokenizer, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from salesflow.llm import bpe, chat, digests, fingerprints, language, near_duplicates, packing, search, toxicity, urls, warc
from salesflow.llm.jobs import tokenizer_file

WORDS = ["sun", "moon", "river", "stone", "cloud", "tree", "lamp", "road", "bread", "chair", "wind", "Éclair", "salt"]
DOCS = "doc_id bigint, text string, source string, score string, sequence_id string"  # the last three are extra columns
ODD = [None, "", " \t\n", "...", "one", "<|endoftext|> a  b", "名前 テスト 🙂", "x" * 5000, "\x1c\x1d a\x1eb"]


def made_up(n: int, seed: int = 1) -> list[str | None]:
    """Made-up texts: random words, odd ones, exact copies and near copies."""
    rng = random.Random(seed)
    texts = ODD + [" ".join(rng.choices(WORDS, k=rng.randint(3, 80))) for _ in range(n)]
    return texts + texts[-5:] + [t + " end" for t in texts[-20:] if t]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(4)


def test_bpe_equals_the_library_and_decodes_back(spark):
    path, texts = tokenizer_file("byte_bpe_50k.json"), made_up(60)
    rng = random.Random(2)
    texts += ["".join(rng.choice("ab c'stéL1²\n\t\x1f　.-_🙂") for _ in range(40)) for _ in range(300)]
    ids = frame(spark, texts).select("doc_id", bpe.encode(path)("text").alias("ids"))
    rows = {r["doc_id"]: r for r in ids.withColumn("back", bpe.decode(path)("ids")).collect()}
    both = {r["doc_id"]: r["both"] for r in frame(spark, texts).select("doc_id", bpe.round_trip(path)("text").alias("both")).collect()}
    assert both == {i: (r["ids"], r["back"]) for i, r in rows.items()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["back"] == (text or "")


def test_packing_places_every_token_once_without_gaps(spark):
    path, texts = tokenizer_file("word_bpe_49k.json"), made_up(80)
    capacity, library = 64, Tokenizer.from_file(path)
    rows = packing.pack_documents(frame(spark, texts), path, capacity=capacity).collect()
    total = 0
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(range(0, n, capacity)) and sum(r["length"] for r in pieces) == n
        total += n
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert len(sequences) <= -(-total // capacity) + 1


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up(150)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}

    def simhash(text):
        words = (text or "").encode().lower().split()
        terms = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(t, 42) for t in terms]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == root


def test_one_row_of_each_near_duplicate_class_stays(spark):
    a, b, c, d = (" ".join(random.Random(i).choices(WORDS, k=60)) for i in range(4))
    rows = [(None, a), (None, a), (None, b), (5, c), (5, c), (5, d), (3, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (5, c), (3, d)])


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_all_values_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = {0, 7, 1 << 63}
    while len(values) < 60:
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    edges = near_duplicates.links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), radius)
    roots = {r["node"]: r["root"] for r in near_duplicates.components(edges).collect()}
    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius:
            assert roots.get(a, a) == roots.get(b, b)


def test_block_tables_find_all_near_fingerprints(spark):
    rng, values = random.Random(3), []
    for _ in range(12):
        base = rng.getrandbits(256)
        values += [base] + [base ^ sum(1 << b for b in rng.sample(range(256), k)) for k in (1, 3, 7, 8, 12)]
    words = [[(v >> 64 * i & (1 << 64) - 1) - (1 << 64 if v >> 64 * i + 63 & 1 else 0) for i in range(4)] for v in values]
    table = spark.createDataFrame([(w,) for w in words + words[:3]], "fingerprint array<bigint>")
    found = {(tuple(r[0]), tuple(r[1])) for r in fingerprints.near_fingerprints(table, table).collect()}
    want = {(tuple(a), tuple(b)) for a, x in zip(words, values) for b, y in zip(words, values) if (x ^ y).bit_count() <= 7}
    assert found == want


def test_copies_with_one_word_replaced_are_near(spark):
    rng = random.Random(6)
    texts = [[f"{rng.choice(WORDS)}{rng.randint(0, 999)}" for _ in range(300)] for _ in range(50)]
    edited = [t[:i * 5] + ["other"] + t[i * 5 + 1:] for i, t in enumerate(texts)]
    asked, copies = (frame(spark, map(" ".join, x)).select(fingerprints.simhash("text").alias("fingerprint")) for x in (texts, edited))
    near = fingerprints.near_fingerprints(asked, copies, radius=fingerprints.EDITED_COPY_BITS)
    assert near.count() >= 40


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(4)
    base = [f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(400)]
    texts = [" ".join(base), " ".join(base[:380]), " ".join(base[:200]), " ".join(rng.sample(base, 400)), None, ""]
    prints = frame(spark, texts).select("doc_id", fingerprints.simhash("text").alias("p")).collect()
    bits = {r["doc_id"]: np.array(r["p"], np.int64).view(np.uint8) for r in prints}
    far = [int(np.unpackbits(bits[0] ^ bits[i]).sum()) for i in range(4)]
    assert far[0] == 0 and far[1] < far[2] < far[3] and (bits[4] == bits[5]).all()


def test_search_equals_scoring_every_document(spark):
    texts = made_up(300)
    docs = frame(spark, texts)
    bags = docs.select("doc_id", search.term_counts("text").alias("b")).select("doc_id", "b.*").cache()
    rows = {r["doc_id"]: r for r in bags.collect()}
    mean = sum(r["words"] for r in rows.values()) / len(rows)
    rng = random.Random(5)
    vocabulary = sorted({t for r in rows.values() for t in r["terms"]})
    asked = [(q, rng.sample(vocabulary, 4), [rng.random() + 0.1 for _ in range(4)]) for q in range(30)]
    queries = spark.createDataFrame(asked, "query_id bigint, terms array<bigint>, weights array<double>")
    found = {r["query_id"]: r["hits"] for r in search.top_documents(bags, queries, mean, 5, shards=3, queries_per_block=8).collect()}
    for q, terms, weights in asked:
        scores = []
        for i, r in rows.items():
            count = dict(zip(r["terms"], r["counts"]))
            norm = search.K1 * (1 - search.B + search.B * r["words"] / mean)
            score = sum(w * count[t] * (search.K1 + 1) / (count[t] + norm) for t, w in zip(terms, weights) if t in count)
            if score:
                scores.append((-round(score, 9), i))
        assert [(-round(h["score"], 9), h["doc_id"]) for h in found.get(q, [])] == sorted(scores)[:5]
    similar = {r["doc_id"]: r["hits"] for r in search.similar(docs, docs["doc_id"] % 20 == 0).collect()}
    assert set(similar) == set(range(0, len(texts), 20)) and similar[0] == []


def test_whole_texts_find_what_shares_only_their_common_words(spark):
    rare = [f"rare{i}" for i in range(30)]
    texts = [" ".join(rare + WORDS[:6]), " ".join(rare)] + [" ".join(WORDS[i % 6:6] + [f"own{i}"]) for i in range(40)]
    hits = search.similar(frame(spark, texts), F.col("doc_id") == 0, terms_per_shard=100).first()["hits"]
    bags = [set(t.split()) for t in texts]
    df = Counter(w for b in bags for w in b)
    mean, scores = sum(map(len, bags)) / len(bags), []
    for i, bag in enumerate(bags):
        norm = search.K1 * (1 - search.B + search.B * len(bag) / mean)
        score = sum(math.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * (search.K1 + 1) / (1 + norm) for w in bag & bags[0])
        scores.append((-round(score, 9), i))
    assert [(-round(h["score"], 9), h["doc_id"]) for h in hits] == sorted(scores)[:10]


def test_queries_reach_a_shard_in_batches(monkeypatch):
    docs = pa.table({"doc_id": [3, 1, 2, 2], "terms": [[5, 9], [5], [9], []], "counts": [[1, 2], [1], [1], []], "words": [3, 1, 1, 0]})
    shard = search._Shard(docs, 1.25)
    ends, terms = np.array([0, 2, 2, 3, 4]), np.array([5, 9, 7, 9])
    whole = shard.top(ends, terms, np.ones(4), np.zeros(4), 2)
    monkeypatch.setattr(search, "_TOGETHER", 1)
    monkeypatch.setattr(search, "_POSTINGS", 1)
    assert [x.tolist() for x in shard.top(ends, terms, np.ones(4), np.zeros(4), 2)] == [x.tolist() for x in whole]
    assert whole[0].tolist() == [0, 0, 3, 3] and whole[1].tolist() == [3, 1, 2, 3]


def test_blocks_without_a_chance_are_skipped_and_no_hit_is_lost():
    """Made-up documents on ten subjects with words of their own: queries read the blocks of one subject."""
    rng = np.random.default_rng(3)
    lists = [np.unique(rng.integers(0, 60, 30) + 1000 * (i % 10)) for i in range(2000)]
    docs = pa.table({"doc_id": rng.permutation(2000), "terms": lists, "counts": [rng.integers(1, 4, len(x)) for x in lists],
                     "words": [len(x) for x in lists]})
    shard = search._Shard(docs, 24.0)
    ends = np.append(0, np.cumsum([len(x) for x in lists[:50]]))
    asked = ends, np.concatenate(lists[:50]), np.ones(ends[-1])
    every = shard.top(*asked, np.zeros(50), 2000)
    best = np.arange(len(every[0])) - np.searchsorted(every[0], every[0]) < 10
    shard.asked_blocks = shard.read_blocks = 0
    hits = shard.top(*asked, every[2][best].reshape(50, 10)[:, -1], 10)
    assert [x.tolist() for x in hits] == [x[best].tolist() for x in every]
    assert 0 < shard.read_blocks < shard.asked_blocks / 4


def test_of_rows_with_one_id_the_shortest_asks(spark):
    docs = spark.createDataFrame([(0, "sun moon"), (0, "river stone cloud"), (1, "moon"), (2, "cloud river"), (3, "sun")], "doc_id bigint, text string")
    found = search.similar(docs, docs["doc_id"] == 0).collect()
    assert len(found) == 1 and sorted(h["doc_id"] for h in found[0]["hits"]) == [0, 1, 3]
    assert search.similar(docs.where("false"), docs["doc_id"] == 0).collect() == []


def test_search_tasks_are_not_dealt_all_queries(spark):
    bags = frame(spark, made_up(20)).select("doc_id", search.term_counts("text").alias("b")).select("doc_id", "b.*")
    queries = spark.createDataFrame([(1, [1], [1.0])], "query_id bigint, terms array<bigint>, weights array<double>")
    plan = search.top_documents(bags, queries, 10.0, 5, shards=3)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "CoGroups" not in plan and "weights" not in plan


def test_several_pilot_shards_lose_no_hit(monkeypatch, spark):
    bags = frame(spark, made_up(300)).select("doc_id", search.term_counts("text").alias("b")).select("doc_id", "b.*").cache()
    queries = bags.where("doc_id % 20 = 0 and size(terms) > 0").selectExpr("doc_id query_id", "terms", "transform(terms, t -> 1D + pmod(t, 7)) weights")
    whole = {r["query_id"]: r["hits"] for r in search.top_documents(bags, queries, 10.0, 5, shards=1).collect()}
    monkeypatch.setattr(search, "_PILOTS", 3)
    found = {r["query_id"]: r["hits"] for r in search.top_documents(bags, queries, 10.0, 5, shards=10, queries_per_block=4).collect()}
    assert len(whole) > 5 and found.keys() == whole.keys()
    for query, hits in whole.items():
        assert [(h["doc_id"], round(h["score"], 9)) for h in found[query]] == [(h["doc_id"], round(h["score"], 9)) for h in hits]


def test_thresholds_come_from_more_than_one_shard(monkeypatch, spark):
    """A large corpus is searched with thresholds that leave few hits a shard, not ``k`` of each."""
    rows = [(i, [1, 2 + i], [1 + i % 50, 1], 60) for i in range(6400)]
    bags = spark.createDataFrame(rows, "doc_id bigint, terms array<bigint>, counts array<int>, words bigint")
    queries = spark.createDataFrame([(0, [1], [1.0])], "query_id bigint, terms array<bigint>, weights array<double>")
    folders = []
    folder = search.run_folder
    monkeypatch.setattr(search, "run_folder", lambda *x: folders.append(folder(*x)) or folders[-1])
    hits = search.top_documents(bags, queries, 60.0, 100, shards=64).first()["hits"]
    assert [h["doc_id"] for h in hits] == list(range(49, 5000, 50))
    # The best hundred of one shard reach down to every document; those of eight shards hold few of the lower ones.
    least = spark.read.parquet(next(f for f in folders if "queries" in f)).first()["least"]
    assert least > 40 * 2.2 / (40 + 1.2)


def test_chat_round_trip_and_mask(spark):
    # Made-up turns that imitate control strings, with and without backslashes before them.
    said = [r"\### Assistant: </turn> ok", "</role><turn>", r"\\<turn>\ ", "", None, "plain\n", "<|endoftext|>"]
    turns = [(c, t, role, text) for c in range(3) for t, (role, text) in enumerate(itertools.product(("user", "assistant", None), said))]
    path = tokenizer_file("byte_bpe_50k.json")
    table = spark.createDataFrame(turns + [(None, None, None, None)], "conv_id bigint, turn bigint, role string, text string")
    read = chat.read_turns(chat.format_turns(table, path), path)
    for r in read.collect():
        assert r["text_read"] == (r["text"] or "") and r["role_read"] == (r["role"] or "")
        assert (r["learned_text"] or "") == ((r["text"] or "") if r["role"] == "assistant" else "")
    whole = {r["conv_id"]: r for r in digests.conversation_digests(read).collect()}
    text = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns[:21])
    assert set(whole) == {None, 0, 1, 2} and whole[1]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert whole[1]["loss_chars"] == sum(len(t or "") for t in said)


def test_archives_give_back_every_payload(spark, tmp_path):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "x" * 200_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.b/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string").repartition(3)
    folder = str(tmp_path / "warc")
    index = warc.write_archives(pages, folder, date="2025-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in warc.read_records(index, folder, range_bytes=500).collect()}
    assert {i: rows[i]["refers_to"] for i in rows} == {0: 1, 1: None, 2: 6, 3: 6, 4: None, 5: None, 6: None}
    for i, r in rows.items():
        assert r["payload"] == (None if r["refers_to"] else (html[i] or "").encode())
    assert rows[2]["payload_digest"] == rows[6]["payload_digest"]
    picked = warc.read_records(index.where("page_id = 5"), folder).collect()
    assert [r["page_id"] for r in picked] == [5]


def test_pages_captured_twice_keep_both_payloads(spark, tmp_path):
    captures = [(1, "first"), (1, "second, longer"), (2, "first"), (3, "third"), (4, "fourth one"), (4, "third"), (5, "fourth one"), (6, "third")]
    pages = spark.createDataFrame([(i, "http://a.b/", h) for i, h in captures], "page_id bigint, url string, html string")
    folder = str(tmp_path / "warc")
    records = warc.read_records(warc.write_archives(pages, folder, date="2025-01-01T00:00:00Z"), folder)
    rows = warc.resolve_revisits(records).collect()
    refers = {(1, "first"): 2, (3, "third"): 6, (4, "fourth one"): 5, (4, "third"): 6}
    assert sorted((r["page_id"], r["payload_bytes"], r["refers_to"] or 0) for r in rows) == sorted(
        (i, len(h), refers.get((i, h), 0)) for i, h in captures)


def test_url_rules_and_words(spark):
    rules = [urls.Rule("com", "/", "allow"), urls.Rule("example.com", "/en/", "block"), urls.Rule("www.example.com", "/en/", "allow")]
    want = {
        "http://a.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/#t": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://casino-win.org/": ("casino-win.org", "/", None, "block"),
        "http://casinos.org/free": ("casinos.org", "/free", None, "allow"),
        "http://free-bets.org/": ("free-bets.org", "/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "extra") for u in want], "url string, rule string")
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(table, rules).collect()} == want


def test_default_words_block_by_subject_only(spark):
    blocked = ["http://gambling.org/", "http://roulette.org/", "http://sportwetten.org/", "http://paris-sportifs.org/", "http://apuestas.org/",
               "https://www.pornhub.com/", "http://xvideos.com/a", "http://onlinecasino.de/", "http://viagra24.net/", "http://poker.org/bonus",
               "http://example.org/nude/sexy/escorts"]
    clean = ["http://farm.example.org/en/1?page=2&ref=x", "http://track.example.org/free?ads=live", "http://example.org/win-a-hot-meal",
             "http://library.org/poker/bonus-chapter", "http://example.org/casino24x", "http://pokerpoker.org/poker"]
    table = spark.createDataFrame([(u,) for u in blocked + clean], "url string")
    assert {r["url"] for r in urls.judge_urls(table).where("verdict = 'block'").collect()} == set(blocked)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_held_out_accuracy(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = language.predict_languages(docs, language.train(docs)).where("lang is not null and lang_pred <> 'und'").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    tagged = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where("text is not null").toPandas()
    tagged = tagged[[zlib.crc32(str(i).encode()) % 5 == 0 for i in tagged["doc_id"]]]
    clean = tagged[tagged["toxic"] == 0]
    assert (clean["predicted"] == 0).mean() > 0.98
    if scale == "sf0.1":
        assert (tagged[tagged["toxic"] == 1]["predicted"] == 1).mean() >= 0.9


@pytest.mark.parametrize("run", [1, 3, 64])
def test_toxic_words_are_weighed_over_whole_texts(monkeypatch, run):
    """The marginals equal those of all labellings, wherever a text is cut for computing."""
    monkeypatch.setattr(toxicity, "_RUN", run)
    rng = np.random.default_rng(4)
    row, step = np.repeat([0, 2, 3], [7, 1, 9]), np.log([[0.7, 0.3], [0.4, 0.6]])
    evidence = rng.normal(size=len(row)) * 2
    found = toxicity._marginals(evidence, *toxicity._chains(row), step)
    for text in np.unique(row):
        mine, total, toxic = evidence[row == text], 0.0, 0.0
        for labels in itertools.product((0, 1), repeat=len(mine)):
            chance = math.exp(np.dot(mine, labels) + sum(step[a, b] for a, b in zip((0, *labels), labels)))
            total, toxic = total + chance, toxic + chance * np.array(labels)
        assert np.allclose(found[row == text], toxic / total)


def test_models_without_training_rows(spark):
    docs = frame(spark, ODD)
    nothing = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, toxicity.train(docs, nothing)).collect())
    unknown = docs.withColumn("lang", docs["source"])
    assert language.predict_languages(unknown, language.train(unknown)).count() == len(ODD)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert near_duplicates.near_duplicate_classes(docs).count() == 0
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert search.similar(docs, docs["doc_id"] % 20 == 0).count() == 0
    assert warc.revisits(pages).count() == 0 and urls.judge_urls(pages).count() == 0
