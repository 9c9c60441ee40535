"""Toxic documents and their offending words, by a linear-chain conditional random field.

Labels say only which documents are toxic, so tokens are labelled first: by the words and word beginnings
that toxic documents of the sample have more often than chance allows and far more densely than clean ones.
The field then learns from these tokens.  A token's evidence is the sum of the weights of the word
and of its first letters, so new endings of a known stem are recognised; transitions carry evidence to neighbours.

Forward-backward gives each word its probability of being toxic; words over one half are reported by place.  Their sum,
the number of toxic words to expect, and the length of the text decide a document's score: clean texts may have
such a word by chance, the more so the longer they are.  Texts are computed in runs of 64 words side by side, and messages
pass from run to run, so the runs do not show in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Words, mix, slices
from .executors import arrow_udf
from .sampling import held_out, labelled_texts

_BITS = 30  # of a feature's number; the table of weights has a place for each of its first 22
_TAG = 8
_STEMS = (4, 5, 6, 7)  # bytes of a word's beginning; the whole word is a feature as well
_RUN = 64


def _features(words: Words) -> np.ndarray:
    """The hashed features of each word: the word itself and its beginnings, told apart by length."""
    kinds = [words.hashes(), *(words.hashes(np.minimum(words.start + n, words.end)) + np.uint64(n) for n in _STEMS)]
    return np.stack([(h >> np.uint64(64 - _BITS)).astype(np.int64) for h in kinds], 1)


def _chains(row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay the words of each text out in runs: each word's run and place there, and which runs go on with a text."""
    at = np.arange(len(row))
    first = np.flatnonzero(np.diff(row, prepend=-1))
    place = at - np.repeat(first, np.diff(first, append=len(row)))
    starts = place % _RUN == 0
    return np.cumsum(starts) - 1, place % _RUN, place[starts] > 0


def _marginals(evidence: np.ndarray, run: np.ndarray, place: np.ndarray, joined: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic.  ``step[x, y]`` scores going from state x to state y."""
    if not len(evidence):
        return evidence
    n, length = len(joined), int(place.max()) + 1
    inside = np.zeros((length + 1, n), bool)
    inside[place, run] = True
    score = np.zeros((length, n))
    score[place, run] = evidence
    # Runs start without word from their neighbours and are computed anew with it until it no longer changes.
    ahead, before = np.empty((length, n)), np.full(n, -np.inf)  # log odds of toxic from the words up to here
    while True:
        last = before
        for t in range(length):
            last = ahead[t] = score[t] + np.logaddexp(step[0, 1], last + step[1, 1]) - np.logaddexp(step[0, 0], last + step[1, 0])
        heard = np.where(joined, np.roll(last, 1), -np.inf)
        if np.allclose(heard, before, 0, 1e-9):
            break
        before = heard
    goes_on = np.append(joined[1:], False)
    inside[length] = goes_on
    back, after = np.zeros((length, n)), np.zeros(n)  # log odds of toxic from the words after here
    while True:
        later = after
        for t in range(length - 1, -1, -1):
            odds = np.logaddexp(step[1, 0], later + step[1, 1]) - np.logaddexp(step[0, 0], later + step[0, 1])
            back[t] = np.where(inside[t + 1], odds, 0)
            later = score[t] + back[t]
        heard = np.where(goes_on, np.roll(later, -1), 0)
        if np.allclose(heard, after, 0, 1e-9):
            break
        after = heard
    return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500)))[place, run]


def _first_of_copies(words: Words, lows: int = 3) -> np.ndarray:
    """Some smallest hashes of each text's word pairs.  Near copies share at least one, other texts hardly ever."""
    terms = words.hashes()
    terms[:-1] = np.where(words.row[1:] == words.row[:-1], terms[:-1] * np.uint64(3) + terms[1:], terms[:-1])
    out = np.zeros((words.rows, lows), np.uint64)
    first = np.flatnonzero(np.diff(words.row, prepend=-1))
    for i in range(lows if len(first) else 0):
        terms = mix(terms + np.uint64(1))
        out[words.row[first], i] = np.minimum.reduceat(terms, first)
    return out


def _telling_features(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features more toxic documents have than by chance, at ten times the rate per word of clean ones or more."""
    size, kinds = int(features.max(initial=0)) + 1, features.shape[1]
    flat, bad_word = features.reshape(-1), np.repeat(toxic[doc], kinds)
    rate = [np.bincount(flat[bad_word == x], minlength=size) / max(1, np.count_nonzero(toxic[doc] == x)) for x in (True, False)]
    keys = np.unique(np.repeat(doc, kinds) * size + flat)
    inside, feature = toxic[keys // size], keys % size
    bad, fine = np.bincount(feature[inside], minlength=size), np.bincount(feature[~inside], minlength=size)
    # The chance of so many toxic ones among the documents with a feature; expect under 0.1 such features among all.
    share = min(0.9, max(0.05, inside.mean()))
    both = np.maximum(1, bad + fine)
    surprise = bad * np.log(np.maximum(bad, 1) / both / share) + fine * np.log(np.maximum(fine, 1) / both / (1 - share))
    return (bad >= 3) & (bad > both * share) & (surprise >= np.log(10 * max(10, size))) & (rate[0] >= 10 * rate[1])


def _summary(chance: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """What decides a text's score: a constant, how many toxic words to expect, and how many words there are."""
    toxic, words = np.bincount(row, chance, rows), np.bincount(row, minlength=rows)
    return np.stack([np.ones(rows), np.log(toxic + 0.1), np.log(words + 1)], 1)


class ToxicityModel:
    """Weights of the field: one for each hashed feature and one for each pair of neighbouring states."""

    def __init__(self, texts: list[str], toxic: list[bool], rounds: int = 30):
        self.weights = np.zeros(1 << _BITS - _TAG, np.float16)
        self.tags = np.zeros(1 << _BITS - _TAG, np.uint8)
        self.step = np.log([[0.99, 0.01], [0.9, 0.1]])
        self.blend = np.array([-10.0, 0, 0])  # nothing is toxic until learned
        found, docs, lows, row = [], [], [], 0
        for data, offsets in slices(pa.array(texts, pa.string())):
            words = Words(data, offsets)
            found.append(_features(words))
            docs.append(words.row + row)
            lows.append(_first_of_copies(words))
            row += words.rows
        if not any(toxic) or not found:
            return
        used, features = np.unique(np.concatenate(found), return_inverse=True)
        features, doc, label = features.reshape(-1, 1 + len(_STEMS)), np.concatenate(docs), np.array(toxic, bool)
        # Near copies would pass off all their words as typical, so one text of each group teaches.
        single = np.ones(len(label), bool)
        for low in np.concatenate(lows).T:
            once = np.zeros(len(label), bool)
            once[np.unique(low, return_index=True)[1]] = True
            single &= once
        features, doc = features[single[doc]], doc[single[doc]]
        truth = _telling_features(features, doc, label)[features].any(1) & label[doc]
        told = np.zeros(len(label), bool)  # a toxic text without a listed word says nothing about its words
        told[doc[truth]] = True
        use = (told | ~label)[doc]
        features, doc, truth = features[use], doc[use], truth[use].astype(float)
        if truth.any():
            weights = self._fit(features, doc, truth, len(used), rounds)
            heavy = np.argsort(np.abs(weights))  # the heaviest of the features that share a place stays
            self.weights[used[heavy] >> _TAG] = weights[heavy]
            self.tags[used[heavy] >> _TAG] = used[heavy] & ((1 << _TAG) - 1)
            chance = _marginals(weights[features].sum(1), *_chains(doc), self.step)
            seen = np.unique(doc)
            self.blend = self._fit_blend(_summary(chance, doc, len(label))[seen], label[seen])

    @staticmethod
    def _fit_blend(known: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Logistic regression by Newton's method, held near zero by a small penalty."""
        blend = np.zeros(known.shape[1])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(known @ blend, -30, 30)))
            bend = (known * (chance * (1 - chance))[:, None]).T @ known + 0.1 * np.eye(len(blend))
            blend += np.linalg.solve(bend, known.T @ (label - chance) - 0.1 * blend)
        return blend

    def _fit(self, features: np.ndarray, doc: np.ndarray, truth: np.ndarray, size: int, rounds: int) -> np.ndarray:
        """The weights of the features by adaptive gradient steps that raise the likelihood of the labels."""
        weights, seen = np.zeros(size), np.full(size, 1e-8)
        run, place, joined = _chains(doc)
        pairs = np.zeros((2, 2))
        now = truth.astype(int)
        np.add.at(pairs, (np.where((place > 0) | joined[run], np.roll(now, 1), 0), now), 1)
        # Transitions are counted; the evidence is fitted around them.
        self.step = np.log((pairs + 1) / (pairs + 1).sum(1, keepdims=True))
        for _ in range(rounds):
            wrong = truth - _marginals(weights[features].sum(1), run, place, joined, self.step)
            slope = np.zeros(size)
            for kind in range(features.shape[1]):
                slope += np.bincount(features[:, kind], wrong, size)
            slope -= 0.01 * weights
            seen += slope * slope
            weights += slope / np.sqrt(seen)
        return weights

    def _evidence(self, words: Words) -> np.ndarray:
        out = np.zeros(len(words.start))
        for feature in _features(words).T:
            place = feature >> _TAG
            out += np.where(self.tags[place] == feature & ((1 << _TAG) - 1), self.weights[place], 0)
        return out

    def tag(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each text of a run its score, and the byte spans of its toxic words, one after the other."""
        words = Words(data, offsets)
        chance = _marginals(self._evidence(words), *_chains(words.row), self.step)
        score = 1 / (1 + np.exp(-np.clip(_summary(chance, words.row, words.rows) @ self.blend, -500, 500)))
        score[np.bincount(words.row, minlength=words.rows) == 0] = 0
        bad = np.flatnonzero(chance >= 0.5)
        spans = np.stack([words.start[bad], words.end[bad]], 1) - offsets[words.row[bad], None]
        return score, np.split(spans, np.searchsorted(words.row[bad], np.arange(1, words.rows)))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ToxicityModel:
    """Train on at most ``per_label`` toxic and as many clean texts, none of them held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    rows = labelled_texts(docs, known, per_label)
    return ToxicityModel([t for t, _ in rows], [y == 1 for _, y in rows])


def tag(model: ToxicityModel):
    """An Arrow UDF: a text's toxicity ``score`` and ``spans``, the byte offsets of its toxic words in UTF-8."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    @arrow_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint>>>")
    def tagged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores, spans = [np.empty(0)], []
            for part in slices(batch):
                score, found = model.tag(*part)
                scores.append(score)
                spans += found
            flat = np.concatenate(spans) if spans else np.empty((0, 2), np.int64)
            ends = np.cumsum([0, *map(len, spans)]).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], fields=list(span))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(ends, pairs)],
                                             ["score", "spans"])

    return tagged


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on, else 0) and ``spans`` to ``docs`` from ``text`` alone.

    Null and wordless texts have score 0 and no spans.
    """
    return (docs.withColumn("_found", tag(model)(F.col("text")))
            .withColumns({"score": F.col("_found.score"), "predicted": (F.col("_found.score") >= 0.5).cast("int"),
                          "spans": F.col("_found.spans")})
            .drop("_found"))
