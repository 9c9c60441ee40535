"""Landed files and API responses as record tables.

The landing table lists each file once per (path, modification_time) with its bytes in ``content``.
Parsing runs on the executors: each task parses whole files with Python's csv and json modules
(quoted cells with commas and line breaks, number text kept exactly as written), and emits one row per
record.  Everything after parsing - routing, field rules, keys, ids - is done with Spark expressions.

Record rows have the raw shape
``path, modification_time, format, record_no, fields MAP<STRING,STRING>, non_string ARRAY<STRING>``;
the map keeps an absent key apart from a null value, and ``non_string`` lists the keys whose JSON
value is not a string (null included).
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parsing helpers travel to the executors by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_KEY = ["path", "modification_time"]
# Streams take files that landed late, whatever their time.
ANY_AGE = "36500d"
LOAD_ORDER = ["modification_time", "path", "record_no"]

_PARSED_SCHEMA = ("path string, modification_time timestamp_ntz, format string, record_no long, "
                  "parse_ok boolean, n_elements long, keys array<string>, vals array<string>, "
                  "non_string array<string>")


def entries(landed: DataFrame, channel: str = "inbox") -> DataFrame:
    """Distinct (path, modification_time) entries of one channel, with file name, stem and suffix."""
    e = landed.where(F.col("channel") == channel).dropDuplicates(ENTRY_KEY)
    name = F.regexp_extract("path", r"[^/]*$", 0)
    return (e.withColumn("file_name", name)
            .withColumn("suffix", F.regexp_extract(name, r"\.([^.]*)$", 1))
            .withColumn("stem", F.regexp_replace(name, r"\.[^.]*$", "")))


LANDED_SCHEMA = ("path string, modification_time timestamp_ntz, length long, content binary, channel string, "
                 "declared_type string, http_status int")


def _as_landed(listing: DataFrame) -> DataFrame:
    return listing.select(F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                          F.col("length"), F.col("content"), F.lit("inbox").alias("channel"),
                          F.lit(None).cast("string").alias("declared_type"), F.lit(None).cast("int").alias("http_status"))


def landed_from_folder(spark, inbox: str) -> DataFrame:
    """The files of one landing folder (no recursion) in the landing-table shape."""
    return _as_landed(spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(inbox))


def landed_stream(spark, inbox: str) -> DataFrame:
    """New files of a landing folder as a stream, in the landing-table shape."""
    return _as_landed(spark.readStream.format("binaryFile").option("maxFileAge", ANY_AGE).load(inbox))


def file_entries(landed: DataFrame) -> DataFrame:
    """Inbox entries whose suffix is csv or json in any case, with ``format`` set."""
    e = entries(landed, "inbox")
    fmt = F.lower(F.col("suffix"))
    return e.where(fmt.isin("csv", "json")).withColumn("format", fmt)


# --------------------------------------------------------------------------------------------------
# Per-file parsing (runs inside tasks).

class _NumberText(str):
    """A JSON number or constant, kept as the text written in the file."""


def _clean(s: str) -> str:
    """Text that can be stored as UTF-8 (lone surrogates from JSON escapes become U+FFFD)."""
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return "".join("\ufffd" if "\ud800" <= c <= "\udfff" else c for c in s)


def _json_text(v) -> str:
    """Compact JSON text of a nested value, numbers as written.  Keeps its own stack: values may be nested deeply."""
    out, todo = [], [v]
    while todo:
        v = todo.pop()
        if isinstance(v, _NumberText):
            out.append(str(v))
        elif isinstance(v, (dict, list)):
            items = v.items() if isinstance(v, dict) else ((None, x) for x in v)
            parts = [_NumberText("{" if isinstance(v, dict) else "[")]
            for i, (key, x) in enumerate(items):
                name = "" if key is None else json.dumps(key, ensure_ascii=False) + ": "
                parts += [_NumberText((", " if i else "") + name), x]
            parts.append(_NumberText("}" if isinstance(v, dict) else "]"))
            todo += reversed(parts)
        else:
            out.append(json.dumps(v, ensure_ascii=False))
    return "".join(out)


def _value_text(v):
    """(text, is_string) of a JSON value: strings as they are, numbers as written, null as None."""
    if v is None:
        return None, False
    if type(v) is str:
        return v, True
    if isinstance(v, bool):
        return ("true" if v else "false"), False
    if isinstance(v, _NumberText):
        return str(v), False
    return _json_text(v), False


def _csv_records(text: str):
    """(record_no, keys, values) per data row; the first non-blank row is the header."""
    header = None
    n = 0
    for row in csv.reader(io.StringIO(text, newline="")):
        if not row:
            continue
        if header is None:
            header = row
            continue
        n += 1
        rec = {}
        for i, k in enumerate(header):
            rec[k] = row[i] if i < len(row) else ""
        yield n, list(rec.keys()), list(rec.values()), []


def _json_records(text: str):
    """(parses, n_elements, records) of a JSON document; records only for a top-level array."""
    try:
        doc = json.loads(text, parse_float=_NumberText, parse_int=_NumberText, parse_constant=_NumberText)
    except (ValueError, RecursionError):
        return False, 0, []
    if not isinstance(doc, list):
        return True, -1, []
    out = []
    for i, el in enumerate(doc, start=1):
        if not isinstance(el, dict):
            continue
        fields = {_clean(k): _value_text(v) for k, v in el.items()}  # of keys that become equal, the last counts
        vals = [None if t is None else _clean(t) for t, _ in fields.values()]
        out.append((i, list(fields), vals, sorted(k for k, (_, is_str) in fields.items() if not is_str)))
    return True, len(doc), out


def _parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    cols = ["path", "modification_time", "format", "record_no", "parse_ok", "n_elements", "keys", "vals",
            "non_string"]
    for pdf in batches:
        rows = []
        for path, mtime, fmt, content in zip(pdf["path"], pdf["modification_time"], pdf["format"], pdf["content"]):
            try:
                text = bytes(content).decode("utf-8")
            except UnicodeDecodeError:
                rows.append((path, mtime, fmt, 0, False, 0, [], [], []))
                continue
            if fmt == "csv":
                recs = list(_csv_records(text))
                rows.append((path, mtime, fmt, 0, True, len(recs), [], [], []))
            else:
                ok, n, recs = _json_records(text)
                rows.append((path, mtime, fmt, 0, ok, n, [], [], []))
            for rec_no, keys, vals, ns in recs:
                rows.append((path, mtime, fmt, rec_no, True, 0, keys, vals, ns))
                if len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file (``path, modification_time, format, content``) on the executors.

    Returns one row per file with ``record_no = 0`` (``parse_ok``: valid UTF-8 and, for JSON, valid
    JSON; ``n_elements``: array length, -1 when the top level is not an array) and one row per record with ``record_no >= 1`` and its
    ``fields`` map.
    """
    parsed = files.select("path", "modification_time", "format", "content").mapInPandas(_parse_partition, _PARSED_SCHEMA)
    return parsed.withColumn("fields", F.map_from_arrays("keys", "vals")).drop("keys", "vals")


def records_of(parsed: DataFrame) -> DataFrame:
    """Record rows of ``parse_files`` output in the raw record shape."""
    return parsed.where(F.col("record_no") > 0).select("path", "modification_time", "format", "record_no",
                                                        "fields", "non_string")


def read_csv_records(landed: DataFrame) -> DataFrame:
    """One record per data row of every valid UTF-8 CSV inbox file, keyed by the file's own header."""
    files = file_entries(landed).where((F.col("format") == "csv") & F.is_valid_utf8("content"))
    return records_of(parse_files(files))


def read_json_records(landed: DataFrame) -> DataFrame:
    """One record per object element of every inbox JSON file whose top level is an array."""
    files = file_entries(landed).where((F.col("format") == "json") & F.is_valid_utf8("content"))
    return records_of(parse_files(files))


def file_ledger(files: DataFrame, parsed: DataFrame, run_time) -> DataFrame:
    """Status and archive name per file entry.

    ``error`` when the bytes are not valid UTF-8 or a JSON file does not parse; ``archive`` otherwise,
    even when no record loads.  The archive name is ``<stem>_<yyyyMMdd_HHmmss><.suffix>``.
    """
    heads = parsed.where(F.col("record_no") == 0).select(*ENTRY_KEY, "parse_ok", "n_elements")
    stamp = F.date_format(F.lit(run_time).cast("timestamp_ntz"), "yyyyMMdd_HHmmss")
    return (files.select(*ENTRY_KEY, "stem", "suffix", "format").join(heads, ENTRY_KEY, "left")
            .select(*ENTRY_KEY, "format",
                    F.when(F.coalesce("parse_ok", F.lit(False)), F.lit("archive")).otherwise(F.lit("error")).alias("status"),
                    F.concat(F.col("stem"), F.lit("_"), stamp, F.lit("."), F.col("suffix")).alias("archive_name")))
