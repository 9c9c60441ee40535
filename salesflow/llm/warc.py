"""WARC archives of web pages, and reading of selected records by their byte ranges.

Writing returns an index with the place, URL and digest of every record.  Reading starts from that index:
neighbouring records are fetched together by one byte-range read, and archives without a selected record are
not opened.  A page whose payload another page has already is written as a revisit without payload.

Archives are reached through ``pyarrow.fs``, so their folder may be any URI that it opens (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..io import cut_lineage
from .executors import send_package

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_INDEX = "archive string, offset bigint, length bigint, page_id bigint, url string, digest string, record_type string"
_RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str, str]:
    """A compressed record, its payload's digest and its type."""
    digest, kind = _digest(payload), "response" if refers_to is None else "revisit"
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:  # a line break would end the header field
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    block = _HTTP + (payload if refers_to is None else b"")
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    raw = "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"
    return gzip.compress(raw, 2, mtime=0), digest, kind


def _parsed(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]

    def page(field: str) -> int | None:
        number = fields.get(field, "<>")[1 + len(_ID):-1]
        return int(number) if number else None

    response = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if response else None,
            "payload_digest": _digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page has: ``page_id``, ``payload_sha1`` and ``refers_to``, the largest id with that payload.

    A page that was captured with several payloads has a row for each that is a revisit.  Payloads under
    ``least_bytes`` bytes are left out.  Null payloads count as empty.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = (pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= least_bytes))
               .select("page_id", F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("_bytes")))
    kept = digests.groupBy("_digest", "_bytes").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (digests.join(kept, ["_digest", "_bytes"]).where("page_id <> refers_to")
            .select("page_id", F.col("_digest").alias("payload_sha1"), "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC archives under ``folder`` and return their stored index.

    One record for each row; rows that repeat an id and payload repeat its record.  ``date`` is the capture time of
    all records.  A task that fails may leave an archive behind; the index names only complete ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out = None
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record, digest, kind = _record(page_id, url, payload, refers_to, date)
                out.write(record)
                rows.append((name, offset, len(record), page_id, url, digest, kind))
                offset += len(record)
                if offset >= archive_bytes:
                    out.close()
                    out = None
            if rows:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                names = ["archive", "offset", "length", "page_id", "url", "digest", "record_type"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if out is not None:
            out.close()

    send_package()
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = (pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_sha1"))
            .join(revisits(pages, least_bytes), ["page_id", "payload_sha1"], "left").select("page_id", "url", "payload", "refers_to"))
    return cut_lineage(rows.mapInArrow(write, _INDEX))


def read_records(index: DataFrame, folder: str, range_bytes: int = 4 << 20, gap_bytes: int = 64 << 10) -> DataFrame:
    """Read the records that ``index`` names from the archives under ``folder``.

    Each task takes stretches of ``range_bytes`` of an archive, in order.  Records at most ``gap_bytes`` apart are
    fetched by one read.  Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits) and
    ``payload_digest``, which is worked out anew for payloads.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                 ("payload_digest", pa.string()), ("payload", pa.binary())]
        for batch in batches:
            for archive, places in zip(*[c.to_pylist() for c in batch.columns]):
                spans: list[list[dict]] = []
                for place in places:
                    if spans and place["offset"] <= spans[-1][-1]["offset"] + spans[-1][-1]["length"] + gap_bytes:
                        spans[-1].append(place)
                    else:
                        spans.append([place])
                with store.open_input_file(f"{base}/{archive}") as file:
                    for span in spans:
                        first, last = span[0]["offset"], span[-1]["offset"] + span[-1]["length"]
                        data = file.read_at(last - first, first)
                        rows = [_parsed(data[p["offset"] - first:p["offset"] - first + p["length"]]) for p in span]
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    send_package()
    stretch = F.floor(F.col("offset") / range_bytes).alias("_stretch")
    places = (index.groupBy("archive", stretch).agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
              .select("archive", "places"))
    return places.mapInArrow(read, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` to ``records`` in place of ``payload``; a revisit's is that of the response with its payload."""
    sizes = cut_lineage(records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop("payload"))
    responses = sizes.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("_bytes"))
    return (sizes.join(responses, ["refers_to", "payload_digest"], "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes"))
