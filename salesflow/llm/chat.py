"""Chat conversations as token ids with a loss mask.

Roles and texts are tokenized one by one and joined by reserved ids above the vocabulary, so no text can
imitate a mark, whatever it says.  The loss mask is a running sum over the marks: up by one where an
assistant's text begins and down where it ends.

As text, the marks are written out.  Strings in a role or text that look like control strings are escaped by a
backslash, one more than they already have before them, and unescaping takes one away again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import Bpe, runs
from .executors import arrow_udf

# How the marks are written, in the order of their ids: start of a turn, end of its role, end of the turn.
MARKS = ("<turn>", "</role>", "\n</turn>\n")
# Strings that are control strings in this template or in common plain-text templates.
CONTROLS = ("<turn>", "</role>", "</turn>", "### System:", "### User:", "### Assistant:", "### Tool:", "<|endoftext|>")
_CONTROL = "|".join(map(re.escape, CONTROLS))
_TO_ESCAPE = re.compile(rf"(\\*(?:{_CONTROL}))")
_ESCAPED = re.compile(rf"\\(\\*(?:{_CONTROL}))")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def _tokenizers(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = True  # strings of special tokens in a text are ordinary text
    encoder.no_truncation()
    encoder.no_padding()
    return encoder, Bpe(path)


def _segments(encoder, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of each text.  Texts are encoded a run at a time, as the encoder's results are far larger than the ids."""
    for run in runs(texts, characters=1 << 18):
        for found in encoder.encode_batch_fast(run, add_special_tokens=False):
            yield np.array(found.ids, np.int32)


def format_turns(turns: DataFrame, tokenizer: str, learned: str = "assistant") -> DataFrame:
    """Format every turn: adds ``ids`` and ``loss`` (0 or 1 for each id) to ``turns``.

    Reads ``role`` and ``text``; null counts as empty.  A conversation is its turns' ids in order, so one of any
    length is never gathered in one row.  ``loss`` marks the texts of role ``learned``.  ``tokenizer`` is the
    path, on every executor, of a byte-level tokenizer file.
    """

    @arrow_udf("struct<ids: array<int>, loss: array<tinyint>>")
    def formatted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder, bpe = _tokenizers(tokenizer)
        start, role_end, end = range(len(bpe.text), len(bpe.text) + len(MARKS))
        for roles, texts in batches:
            roles, texts = roles.fill_null("").to_pylist(), texts.fill_null("").to_pylist()
            segments = _segments(encoder, [escape(x) for pair in zip(roles, texts) for x in pair])
            ids, loss = [], []
            for role in roles:
                head, body = next(segments), next(segments)
                row = np.concatenate([[start], head, [role_end], body, [end]]).astype(np.int32)
                steps = np.zeros(len(row), np.int8)
                if role == learned:
                    steps[len(head) + 2] += 1
                    steps[-1] -= 1
                ids.append(row)
                loss.append(np.cumsum(steps, dtype=np.int8))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.int8()))], ["ids", "loss"])

    return (turns.withColumn("_found", formatted("role", "text"))
            .withColumns({"ids": F.col("_found.ids"), "loss": F.col("_found.loss")}).drop("_found"))


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted turns back: adds ``role_read``, ``text_read``, ``learned_text`` (under the loss mask, null if none) and
    ``chars``, the length of the turn as text, to ``formatted``, from its ``ids`` and ``loss`` alone."""

    @arrow_udf("struct<role: string, text: string, learned: string, chars: bigint>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        _, bpe = _tokenizers(tokenizer)
        marks = len(bpe.text)

        def text(ids: np.ndarray) -> str:
            return bpe.decode(ids.astype("<u4").tobytes())

        for rows, masks in batches:
            out = []
            for ids, loss in zip(rows, masks):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy().astype(bool)
                start, role_end, end = np.flatnonzero(ids >= marks)
                role, body = text(ids[start + 1:role_end]), text(ids[role_end + 1:end])
                out.append({"role": unescape(role), "text": unescape(body),
                            "learned": unescape(text(ids[loss])) if loss.any() else None,
                            "chars": len(role) + len(body) + sum(map(len, MARKS))})
            yield pa.array(out, pa.struct([("role", pa.string()), ("text", pa.string()), ("learned", pa.string()), ("chars", pa.int64())]))

    return (formatted.withColumn("_read", read("ids", "loss"))
            .withColumns({"role_read": F.col("_read.role"), "text_read": F.col("_read.text"),
                          "learned_text": F.col("_read.learned"), "chars": F.col("_read.chars")}).drop("_read"))
