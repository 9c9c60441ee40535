"""Language identification in two steps: first the family, then the language within it.

Both steps are linear support vector machines over hashed runs of three and four bytes.  One machine for
each pair votes: pairs of families first, then pairs of languages of the winning family, so that close
relatives are told apart by a machine that has seen only them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import slices
from .executors import arrow_udf
from .sampling import held_out, labelled_texts

# Families of widely written languages.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_BITS = 13
_RUNS = (3, 4)
_SIZE = len(_RUNS) << _BITS
# ASCII letters in lower case and all other bytes of characters beyond ASCII; the rest counts as a space.
_LETTER = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _features(data: bytes, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the feature at every byte and whether the run lies in one text."""
    letters = _LETTER[np.frombuffer(data, np.uint8)]
    for which, run in enumerate(_RUNS):
        code = np.zeros(len(letters), np.uint32)
        for i in range(run):
            code[:len(letters) - i] = code[:len(letters) - i] * np.uint32(0x01000193) + letters[i:]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        whole = np.ones(len(letters), bool)
        for back in range(1, run):
            ends = offsets[1:] - back
            whole[ends[ends >= offsets[:-1]]] = False
        yield code.astype(np.int64) + (which << _BITS), whole


def _machine(x: np.ndarray, y: np.ndarray, epochs: int = 12, cost: float = 1.0) -> np.ndarray:
    """A linear support vector machine for labels -1 and 1, by dual coordinate descent."""
    norms, weights, alpha = np.einsum("ij,ij->i", x, x) + 1e-12, np.zeros(x.shape[1]), np.zeros(len(y))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i], 0.0), cost)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


class LanguageModel:
    """Family of each language, and one machine for each pair of families and of languages in a family."""

    def __init__(self, texts: list[str], languages: list[str], families: Mapping[str, tuple[str, ...]]):
        home = {language: family for family, members in families.items() for language in members}
        self.languages = sorted(set(languages))
        family_of = [home.get(x, x) for x in self.languages]
        self.families = sorted(set(family_of))
        self.family = np.array([self.families.index(f) for f in family_of], np.int64)
        x = np.zeros((len(texts), _SIZE), np.float32)
        row = 0
        for data, offsets in slices(pa.array(texts, pa.string())):
            for code, whole in _features(data, offsets):
                text = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(offsets))
                np.add.at(x, (text[whole], code[whole]), 1)
            row += len(offsets) - 1
        x /= np.maximum(x.sum(1, keepdims=True), 1)
        scale = 1 / np.sqrt(x.sum(0) / max(1, len(texts)) + 1e-6)
        x *= scale
        truth = np.array([self.languages.index(z) for z in languages], np.int64)
        # (groups, first, second): a machine that votes for one of two families or of two languages
        self.pairs = [(True, a, b) for a, b in combinations(range(len(self.families)), 2)]
        self.pairs += [(False, a, b) for a, b in combinations(range(len(self.languages)), 2)
                       if self.family[a] == self.family[b]]
        self.weights = np.zeros((_SIZE, len(self.pairs)), np.float32)
        for i, (families_, a, b) in enumerate(self.pairs):
            side = self.family[truth] if families_ else truth
            rows = np.flatnonzero((side == a) | (side == b))
            self.weights[:, i] = _machine(x[rows], np.where(side[rows] == a, 1.0, -1.0)) * scale

    def predict(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language number and the certainty, from 0 to 1, of each text of a run."""
        n = len(offsets) - 1
        margins, counts = np.zeros((n, len(self.pairs))), np.zeros(n)
        for code, whole in _features(data, offsets):
            before = np.concatenate([[0], np.cumsum(whole)])[offsets]
            counts += np.diff(before)
            code, filled = code[whole], np.flatnonzero(np.diff(before))
            for i in range(len(self.pairs)) if len(filled) else ():
                margins[filled, i] += np.add.reduceat(self.weights[code, i], before[filled], dtype=np.float64)
        margins /= np.maximum(counts, 1)[:, None]
        sure = 1 / (1 + np.exp(-4 * margins))  # that the first of the pair is right
        family, family_sure = self._vote(sure, True, np.ones((n, len(self.families)), bool))
        language, language_sure = self._vote(sure, False, self.family[None, :] == family[:, None])
        return language, family_sure * language_sure

    def _vote(self, sure: np.ndarray, families: bool, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        votes, least = np.zeros(allowed.shape), np.ones(allowed.shape)
        for i, (of_families, a, b) in enumerate(self.pairs):
            if of_families == families:
                votes[:, a] += (sure[:, i] >= 0.5) + sure[:, i] / 1000  # certainty decides equal votes
                votes[:, b] += (sure[:, i] < 0.5) + (1 - sure[:, i]) / 1000
                least[:, a] = np.minimum(least[:, a], sure[:, i])
                least[:, b] = np.minimum(least[:, b], 1 - sure[:, i])
        best = np.where(allowed, votes, -1).argmax(1)
        return best, least[np.arange(len(best)), best]


def train(docs: DataFrame, per_language: int = 400, families: Mapping[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Train on at most ``per_language`` texts for each ``lang`` of ``docs``, none of them held out."""
    known = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    rows = labelled_texts(docs, known, per_language)
    return LanguageModel([t for t, _ in rows], [y for _, y in rows], families)


def identify(model: LanguageModel):
    """An Arrow UDF: ``language`` and ``score`` of each text.  Only texts with letters have a meaningful one."""
    shared = pa.array(model.languages or ["und"])

    @arrow_udf("struct<language: string, score: double>")
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [model.predict(*part) if model.languages else (np.zeros(len(part[1]) - 1, int), np.zeros(len(part[1]) - 1))
                     for part in slices(batch)]
            language = np.concatenate([x for x, _ in found]) if found else np.empty(0, int)
            score = np.concatenate([x for _, x in found]) if found else np.empty(0)
            yield pa.StructArray.from_arrays([shared.take(pa.array(language)), pa.array(score)], ["language", "score"])

    return predicted


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs`` from its ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_found", identify(model)(F.col("text")))
            .withColumns({"lang_pred": F.when(lettered, F.col("_found.language")).otherwise("und"),
                          "score": F.when(lettered, F.col("_found.score")).otherwise(0.0)})
            .drop("_found"))
