"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its turns as read back, digested in order.

    ``turns`` has ``conv_id``, ``turn``, ``role_read``, ``text_read``, ``learned_text`` and ``chars``.  Turns are ordered by
    ``turn``, then role and text; nulls come first.  Rows stream through a task in that order, so a conversation of
    any length needs no more memory than a batch of rows.
    """
    spread = turns.select("conv_id", "turn", "role_read", "text_read", "learned_text", "chars")
    ordered = spread.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role_read", "text_read")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def closed(rows: list[list]) -> pa.RecordBatch:
            columns = zip(*[(c, n, t.hexdigest(), k, s.hexdigest(), m) for c, n, t, k, s, m in rows])
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

        open_: list | None = None
        for batch in batches:
            done = []
            for conv, _, role, text, learned, chars in zip(*[c.to_pylist() for c in batch.columns]):
                if open_ is None or open_[0] != conv:
                    if open_ is not None:
                        done.append(open_)
                    open_ = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                open_[1] += 1
                open_[2].update(f"{role}\n{text}\n".encode())
                open_[3] += len(learned or "")
                open_[4].update((learned or "").encode())
                open_[5] += chars
            if done:
                yield closed(done)
        if open_ is not None:
            yield closed([open_])

    return ordered.mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint")
