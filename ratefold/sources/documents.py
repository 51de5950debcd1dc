"""Splitting payer rate documents into rows.

A payer file is one JSON object (plain or gzip) holding header keys, a
``provider_references`` array and an ``in_network`` array of segments, each
with ``negotiated_rates`` and optionally ``bundled_codes`` and
``covered_services``.  Spark's JSON reader would make a whole file one row
in one task.  ``split_documents`` instead walks each document with the
standard library decoder, one array element at a time, and emits one row per
header, segment, segment array element and provider reference, carrying the
element's original JSON text so numbers keep the digits they were written
with.  All later work (typing, chunking, joins, counts) is Spark SQL over
those rows, repartitioned away from the task that read the file.

An upload may be larger than one binary value can hold.  ``split_slices`` takes such
uploads in numbered slices and decodes them as one stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
import gzip
import io
from itertools import groupby
import json
import sys
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The splitter runs inside Python workers; ship this module's code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Top-level arrays split into rows; every other top-level key is header.
IN_NETWORK = "in_network"
PROVIDER_REFERENCES = "provider_references"
# Child arrays of a segment, each cut into items.
SEGMENT_ARRAYS = ("negotiated_rates", "bundled_codes", "covered_services")

# Why an upload cannot be ingested, in check order.
UNREADABLE = "unreadable"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
MISSING_IN_NETWORK = "missing_in_network"

PARTS_SCHEMA = T.StructType([
    T.StructField("data_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("problem", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("seq_no", T.LongType()),
    T.StructField("array_name", T.StringType()),
    T.StructField("item_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_segments", T.LongType()),
    T.StructField("n_references", T.LongType()),
    T.StructField("n_rates", T.LongType()),
    T.StructField("n_bundled", T.LongType()),
    T.StructField("n_covered", T.LongType()),
    T.StructField("n_prices", T.LongType()),
])
_FIELDS = PARTS_SCHEMA.fieldNames()
_ARROW_SCHEMA = pa.schema([
    ("data_file", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")),
    ("problem", pa.string()), ("note", pa.string()), ("part", pa.string()), ("seq_no", pa.int64()),
    ("array_name", pa.string()), ("item_no", pa.int64()), ("text", pa.large_string()),
    ("n_segments", pa.int64()), ("n_references", pa.int64()), ("n_rates", pa.int64()),
    ("n_bundled", pa.int64()), ("n_covered", pa.int64()), ("n_prices", pa.int64()),
])

_WHITESPACE = " \t\n\r"
# Characters decoded per read; the consumed prefix is dropped on each read,
# so a walk holds about one array element plus one read.
_READ_SIZE = 1 << 20


class DocumentError(ValueError):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _unique_keys(pairs: list[tuple]) -> dict:
    """An object's members; a repeated key makes the document invalid, since its
    readers would disagree on which value counts."""
    members = dict(pairs)
    if len(members) != len(pairs):
        raise DocumentError(INVALID_JSON)
    return members


def _refuse(constant: str):
    """NaN and Infinity are not JSON."""
    raise DocumentError(INVALID_JSON)


class _Text:
    """A moving window over a text stream, read as the walk advances."""

    def __init__(self, stream):
        self.stream = stream
        self.buf = ""
        self.pos = 0
        self.eof = False
        self.raw = json.JSONDecoder(object_pairs_hook=_unique_keys, parse_constant=_refuse).raw_decode

    def fill(self, size: int = 0) -> bool:
        if self.eof:
            return False
        try:
            chunk = self.stream.read(max(size, _READ_SIZE))
        except UnicodeDecodeError as err:
            raise DocumentError(INVALID_JSON) from err
        except (OSError, EOFError, zlib.error) as err:
            raise DocumentError(UNREADABLE) from err
        if not chunk:
            self.eof = True
            return False
        self.buf = self.buf[self.pos:] + chunk
        self.pos = 0
        return True

    def peek(self) -> str:
        """The next character that is not blank, '' at the end."""
        while True:
            n, i = len(self.buf), self.pos
            while i < n and self.buf[i] in _WHITESPACE:
                i += 1
            self.pos = i
            if i < n:
                return self.buf[i]
            if not self.fill():
                return ""

    def expect(self, char: str) -> None:
        if self.peek() != char:
            raise ValueError(f"expected {char!r}")
        self.pos += 1

    def value(self):
        """Decode the value at the cursor; return it with its text as written."""
        self.peek()
        while True:
            try:
                value, end = self.raw(self.buf, self.pos)
                # A number cut by the window's end goes on in the next read; cut
                # behind its point or exponent sign it reads as a shorter one.
                number = self.buf[self.pos] in "-0123456789"
                if self.eof or end < len(self.buf) and not (number and self.buf[end] in ".eE"):
                    text = self.buf[self.pos:end]
                    self.pos = end
                    return value, text
            except DocumentError:
                raise
            except ValueError:
                if self.eof:
                    raise
            # Read as much again as the value has so far, so that a large one is
            # decoded a few times only.
            self.fill(len(self.buf) - self.pos)


def _array(t: _Text, handle):
    """Walk the array at the cursor; ``handle(index)`` consumes each element.
    Returns the element count."""
    t.expect("[")
    if t.peek() == "]":
        t.pos += 1
        return 0
    n = 0
    while True:
        yield from handle(n)
        n += 1
        c = t.peek()
        t.pos += 1
        if c == ",":
            continue
        if c == "]":
            return n
        raise ValueError("expected , or ]")


def _object(t: _Text, handle):
    """Walk the object at the cursor; ``handle(key)`` consumes each value."""
    t.expect("{")
    if t.peek() == "}":
        t.pos += 1
        return
    seen = set()
    while True:
        if t.peek() != '"':
            raise ValueError("expected a key")
        key, _ = t.value()
        if key in seen:
            raise ValueError("repeated key")
        seen.add(key)
        t.expect(":")
        yield from handle(key)
        c = t.peek()
        t.pos += 1
        if c == ",":
            continue
        if c == "}":
            return
        raise ValueError("expected , or }")


def _object_text(pairs: list[tuple[str, str]]) -> str:
    return "{" + ",".join(json.dumps(k) + ":" + v for k, v in pairs) + "}"


def _reference_rows(t: _Text, seq: int):
    _, text = t.value()
    yield {"part": "provider_reference", "seq_no": seq, "text": text}


def _segment_rows(t: _Text, seq: int):
    """Item rows of one segment's arrays, then the segment row."""
    if t.peek() != "{":
        _, text = t.value()
        yield {"part": "segment", "seq_no": seq, "text": text, "n_rates": 0, "n_bundled": 0,
               "n_covered": 0, "n_prices": 0}
        return
    info: list[tuple[str, str]] = []
    counts = {name: 0 for name in SEGMENT_ARRAYS}
    prices = 0

    def items(key: str, k: int):
        nonlocal prices
        item, text = t.value()
        if key == "negotiated_rates" and isinstance(item, dict):
            found = item.get("negotiated_prices")
            prices += len(found) if isinstance(found, list) else 0
        yield {"part": "item", "seq_no": seq, "array_name": key, "item_no": k, "text": text}

    def member(key: str):
        if key in SEGMENT_ARRAYS and t.peek() == "[":
            counts[key] = yield from _array(t, lambda k: items(key, k))
            return
        _, text = t.value()
        if key not in SEGMENT_ARRAYS:
            info.append((key, text))

    yield from _object(t, member)
    yield {"part": "segment", "seq_no": seq, "text": _object_text(info),
           "n_rates": counts["negotiated_rates"], "n_bundled": counts["bundled_codes"],
           "n_covered": counts["covered_services"], "n_prices": prices}


def _document_rows(t: _Text):
    """Part rows of one document as it is read, then its ``file`` row.

    Raises ``DocumentError`` when the text is not one JSON object; an object
    without an ``in_network`` array is walked (it has no segments) and its
    file row carries the note ``missing_in_network``."""
    first = t.peek()
    if first != "{":
        if first == "":
            raise DocumentError(INVALID_JSON)
        try:
            t.value()
            if t.peek() != "":
                raise ValueError("more than one value")
        except DocumentError:
            raise
        except ValueError as err:
            raise DocumentError(INVALID_JSON) from err
        raise DocumentError(NOT_OBJECT)

    header: list[tuple[str, str]] = []
    state = {"segments": 0, "references": 0, "in_network": False}

    def top(key: str):
        if key == IN_NETWORK and t.peek() == "[":
            state["in_network"] = True
            state["segments"] = yield from _array(t, lambda i: _segment_rows(t, i))
        elif key == PROVIDER_REFERENCES and t.peek() == "[":
            state["references"] = yield from _array(t, lambda i: _reference_rows(t, i))
        else:
            _, text = t.value()
            if key not in (IN_NETWORK, PROVIDER_REFERENCES):
                header.append((key, text))

    try:
        yield from _object(t, top)
        if t.peek() != "":
            raise ValueError("content after the document")
    except DocumentError:
        raise
    except ValueError as err:
        raise DocumentError(INVALID_JSON) from err
    yield {"part": "file", "text": _object_text(header), "n_segments": state["segments"],
           "n_references": state["references"],
           "note": None if state["in_network"] else MISSING_IN_NETWORK}


def _open_text(name: str, stream: io.BufferedIOBase):
    """The upload as a UTF-8 text stream, gunzipped when the name ends in .gz."""
    if name.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    return io.TextIOWrapper(stream, encoding="utf-8", errors="strict", newline="")


def split_document(text: str) -> tuple[dict, list[dict]]:
    """Split one document held as text; returns the file row and the parts."""
    rows = list(_document_rows(_Text(io.StringIO(text, newline=""))))
    return rows[-1], rows[:-1]


def _rows_for_upload(name: str, received_at, content: bytes):
    """Rows of one upload.  A first pass only validates, streaming; the second
    emits rows as they are read, so an invalid upload yields no part rows and
    no pass ever holds the decoded document."""
    base = {"data_file": name, "received_at": received_at}
    try:
        for _ in _document_rows(_Text(_open_text(name, io.BytesIO(content)))):
            pass
    except DocumentError as err:
        yield {**base, "part": "file", "problem": err.reason}
        return
    for row in _document_rows(_Text(_open_text(name, io.BytesIO(content)))):
        yield {**base, **row}


class _Slices(io.RawIOBase):
    """Slices of an upload as one stream; each is taken when the last one is used up."""

    def __init__(self, slices: Iterable[bytes]):
        self.slices = iter(slices)
        self.left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.left:
            found = next(self.slices, None)
            if found is None:
                return 0
            self.left = memoryview(found)
        n = min(len(buffer), len(self.left))
        buffer[:n] = self.left[:n]
        self.left = self.left[n:]
        return n


def rows_of_slices(name: str, received_at, slices: Iterable[bytes]) -> Iterator[dict]:
    """Rows of one upload that comes in slices.

    The stream is read once, so rows are given before the end is known to be good; the
    last row is the ``file`` row, and its ``problem`` tells whether the others count."""
    base = {"data_file": name, "received_at": received_at}
    try:
        for row in _document_rows(_Text(_open_text(name, io.BufferedReader(_Slices(slices), _READ_SIZE)))):
            yield {**base, **row}
    except DocumentError as err:
        yield {**base, "part": "file", "problem": err.reason}


def _to_batch(rows: list[dict]) -> pa.RecordBatch:
    columns = {f: [r.get(f) for r in rows] for f in _FIELDS}
    return pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)


def _split_batches(batches: Iterator[pa.RecordBatch], rows_per_batch: int = 4096):
    pending: list[dict] = []
    for batch in batches:
        names = batch.column("data_file").to_pylist()
        times = batch.column("received_at").to_pylist()
        contents = batch.column("content")
        for i, name in enumerate(names):
            for row in _rows_for_upload(name, times[i], contents[i].as_py()):
                pending.append(row)
                if len(pending) >= rows_per_batch:
                    yield _to_batch(pending)
                    pending = []
    if pending:
        yield _to_batch(pending)


# Text of the rows that are returned together.
_BATCH_TEXT = 1 << 24


def _split_slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def slices():
        last = None
        for batch in batches:
            names, times, numbers = (batch.column(k).to_pylist() for k in range(3))
            for i, key in enumerate(zip(names, times, numbers)):
                # A slice that is there twice is the same one.
                if key != last:
                    yield key[:2], batch.column(3)[i].as_py()
                last = key

    pending, size = [], 0
    for (name, received_at), group in groupby(slices(), lambda s: s[0]):
        for row in rows_of_slices(name, received_at, (content for _, content in group)):
            pending.append(row)
            size += len(row.get("text") or "")
            if size >= _BATCH_TEXT or len(pending) >= 4096:
                yield _to_batch(pending)
                pending, size = [], 0
    if pending:
        yield _to_batch(pending)


def split_slices(slices: DataFrame) -> DataFrame:
    """``split_documents`` for ``slices(data_file, received_at, slice_no, content)``.

    An upload is all slices with one ``data_file`` and ``received_at``.  One task decodes
    it slice by slice and holds about one slice and one array element at a time.  Rows of
    an upload whose ``file`` row has a ``problem`` are to be passed over."""
    upload = ["data_file", "received_at"]
    return (slices.select(*upload, "slice_no", "content").repartition(*upload)
            .sortWithinPartitions(*upload, "slice_no").mapInArrow(_split_slice_batches, PARTS_SCHEMA))


def split_documents(uploads: DataFrame) -> DataFrame:
    """One row per header, segment, segment array item and provider
    reference of every upload (columns ``PARTS_SCHEMA``).

    ``uploads`` has ``data_file``, ``received_at`` and ``content``.  An upload
    that cannot be ingested gives only its ``file`` row, with ``problem`` set
    to the first failing reason."""
    return (uploads.select("data_file", "received_at", "content")
            .mapInArrow(_split_batches, PARTS_SCHEMA))
