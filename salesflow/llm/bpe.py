"""Byte-level BPE encoding and decoding, equal to a given tokenizer file.

Texts are cut at white space, and each distinct piece is encoded once.  The words of new pieces form a
trie, walked depth first.  Each node holds the last token of the encoding of its prefix: the one token
that ends there and can follow the last token of the prefix before it.  A word's ids are read off
its path backwards, so a prefix that many words share is worked out once.

Encoding needs no shuffle: every task encodes the rows it scans.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from .executors import arrow_udf

# The characters with Unicode's White_Space property, as a character class.
SPACES = "\t-\r \x85\xa0  -     　"
# Runs without white space, with one space before if there is one; other white space.
_PIECES = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# How byte-level BPE cuts text into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond so many encoded pieces, a task forgets those that the texts at hand do not use.
_REMEMBERED = 350_000


def _byte_characters() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable ones stand for themselves."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Bpe:
    """The vocabulary, merges and added tokens of a tokenizer file, with what has been encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = _byte_characters()
        ids = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {bytes(map(byte.__getitem__, t)): i for t, i in ids.items() if t not in self.added}
        self.text = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for t, i in [*self.token.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.text[i] = t
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.text))]
        self.merge: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: the rank of its merge, its two halves
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merge[ids[left], ids[right]] = rank
            self.made.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.follows: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` apart when their texts meet.

        Takes back the merges next to the border, latest first.  A merge across the border would have
        come first if it ranks before the merge that used up one of its parts; at equal rank the one
        further left does.
        """
        pair, until = (left, right), float("inf")
        while True:
            across = self.merge.get((left, right))
            if across is not None and across < until:
                self.follows[pair] = False
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a is None and b is None:
                self.follows[pair] = True
                return True
            if b is None or a is not None and a[0] > b[0]:
                until, left = a[0], a[2]
            else:
                until, right = b[0] + 0.5, b[1]

    def _encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each word.  In sorted order the words are the leaves of their trie, depth first."""
        out = {}
        last, begin = [-1], [0]  # at each depth of the current path: the last token and where it begins
        before = b""
        token, packed, follows = self.token, self.packed, self.follows
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], begin[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one start fits.  Mostly the token before grows by a byte, or a shorter one begins.
                guess = begin[-1]
                for start in chain(range(guess, end), range(guess - 1, -1, -1)):
                    t = token.get(word[start:end])
                    if t is not None:
                        left = last[start]
                        fits = left < 0 or follows.get((left, t))
                        if fits or fits is None and self._can_follow(left, t):
                            last.append(t)
                            begin.append(start)
                            break
            ids, end = [], len(word)
            while end:
                ids.append(packed[last[end]])
                end = begin[end]
            ids.reverse()
            out[word] = b"".join(ids)
            before = word
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        rows = [self.cut.split(t) if self.cut and self.cut.search(t) else [t] for t in texts]
        cut = [[[p] if p in self.added else _PIECES.findall(p) for p in row] for row in rows]
        used = {piece for row in cut for part in row for piece in part}
        new = used - self.pieces.keys()
        if new:
            if len(self.pieces) + len(new) > _REMEMBERED:
                self.pieces = {p: self.pieces[p] for p in used - new}
                self.follows = {}
            words = {p: [w.encode() for w in _WORDS.findall(p)] for p in new if p not in self.added}
            ids = self._encode_words({w for ws in words.values() for w in ws})
            for piece, ws in words.items():
                self.pieces[piece] = b"".join([ids[w] for w in ws])
            for piece in new & self.added.keys():
                self.pieces[piece] = self.packed[self.added[piece]]
        known = self.pieces.__getitem__
        return [b"".join([b"".join(map(known, part)) for part in row]) for row in cut]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Bpe:
    """The tokenizer of a file, kept by the Python worker for its next tasks."""
    return Bpe(path)


def runs(texts: list[str], characters: int = 1 << 21) -> Iterator[list[str]]:
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= characters:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(path: str):
    """An Arrow UDF: a text's token ids by the tokenizer file ``path``, as little-endian unsigned 32-bit numbers.

    Strings of added tokens in a text become those tokens.  Null texts count as empty and have no ids.
    The file must be readable at ``path`` on every executor.
    """

    @arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for batch in texts:
            yield pa.array([x for run in runs(batch.fill_null("").to_pylist()) for x in bpe.encode(run)], pa.binary())

    return ids


def decode(path: str):
    """An Arrow UDF: the text of token ids, added tokens included.  Null ids give an empty text."""

    @arrow_udf("string")
    def text(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for batch in ids:
            yield pa.array([bpe.decode(x.as_buffer()) if x.is_valid else "" for x in batch], pa.string())

    return text


def round_trip(path: str):
    """An Arrow UDF: a text's token ids as ``encode`` gives them, and the text decoded from them, as ``ids`` and ``text``.

    Both take place in one Python worker, which holds the vocabulary and the known pieces once.
    """

    @arrow_udf("struct<ids: binary, text: string>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for batch in texts:
            ids = [x for run in runs(batch.fill_null("").to_pylist()) for x in bpe.encode(run)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], ["ids", "text"])

    return both
