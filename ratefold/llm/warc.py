"""Web archives as seekable Zstandard bundles of WARC records.

A bundle is the content of one ``.warc.zst`` file: records grouped into frames that
are compressed on their own, then a seek table with the sizes of all frames, as
seekable-format readers expect it.  An index maps each record to its frame and its
place in the unpacked frame, so one record is read by unpacking one frame.

Bundles are rows of a table, since tasks can write to any store only through Spark;
a retried task then never leaves half a file.  Each row's ``content`` can be saved as
a file as it is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.store import written

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 23
LEVEL = 3
# There is no capture time in the pages table; the header is mandatory.
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Zstandard's seekable format: a skippable frame that ends with a footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

BUNDLE_SCHEMA = ("content binary, records array<struct<record_id: string, frame: int, "
                 "frame_start: long, frame_bytes: long, offset: long, length: long>>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Date", CAPTURED), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("Content-Type", "application/http;msgtype=response")]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    body = http + (payload if refers_to is None else b"")
    headers.append(("Content-Length", str(len(body))))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(headers, block, end) of the record that starts at ``at``."""
    head = data.index(b"\r\n\r\n", at)
    lines = data[at:head].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    end = head + 4 + int(headers["Content-Length"])
    return headers, data[head + 4:end], end + 4


class BundleWriter:
    """Groups records into frames and frames into bundles."""

    def __init__(self, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES):
        self.frame_bytes, self.bundle_bytes = frame_bytes, bundle_bytes
        self.packer = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)
        self._new_bundle()

    def _new_bundle(self) -> None:
        self.frames, self.sizes, self.index = [], [], []
        self.packed, self.open, self.waiting, self.opened = 0, [], [], 0

    def add(self, record_id: str, data: bytes) -> Iterator[dict]:
        """Add a record; yields the bundle if that fills it."""
        self.waiting.append((record_id, self.opened, len(data)))
        self.open.append(data)
        self.opened += len(data)
        if self.opened >= self.frame_bytes:
            self._close_frame()
            if self.packed >= self.bundle_bytes:
                yield self.finish()

    def _close_frame(self) -> None:
        frame = self.packer.compress(b"".join(self.open))
        self.index += [{"record_id": name, "frame": len(self.frames), "frame_start": self.packed,
                        "frame_bytes": len(frame), "offset": offset, "length": length}
                       for name, offset, length in self.waiting]
        self.sizes.append((len(frame), self.opened))
        self.frames.append(frame)
        self.packed += len(frame)
        self.open, self.waiting, self.opened = [], [], 0

    def finish(self) -> dict:
        """The bundle so far, closed with its seek table."""
        if self.open:
            self._close_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        head = struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer))
        bundle = {"content": b"".join([*self.frames, head, table, footer]), "records": self.index}
        self._new_bundle()
        return bundle


def frames_of(content: bytes) -> list[tuple[int, int]]:
    """(start, packed size) of each frame, from the seek table at the end."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    table, start, found = content[-9 - 8 * count:-9], 0, []
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((start, packed))
        start += packed
    return found


def read_one(content: bytes, place) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record, given its entry in ``records``."""
    frame = content[place["frame_start"]:place["frame_start"] + place["frame_bytes"]]
    data = zstandard.ZstdDecompressor().decompress(frame)
    headers, block, _ = parse_record(data, place["offset"])
    return headers, block


def write_bundles(pages: DataFrame, id_column: str = "page_id", url: str = "url", payload: str = "html",
                  least_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages``; returns the table of bundles.

    Among equal payloads of at least ``least_revisit_bytes`` bytes, the row with the
    smallest id becomes a response and the others revisits of it.  A NULL payload is
    an empty one, a NULL url is left out of the record, a NULL id is written as an
    empty one and never referred to; rows that repeat the smallest id are responses.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    given = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), body.alias("payload"),
                         F.unhex(F.sha1(body)).alias("digest"))
    firsts = written(given.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                     .where((F.col("n") > 1) & F.col("first").isNotNull())
                     .select(F.col("digest").alias("first_digest"), F.col("first")), "first-payloads")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    rows = (given.join(firsts, F.col("digest") == F.col("first_digest"), "left")
            .select("id", "url", "payload", refers.alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter()
        schema = pa.schema([("content", pa.binary()), ("records", pa.list_(pa.struct(
            [("record_id", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()),
             ("frame_bytes", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])))])
        for batch in batches:
            for values in zip(*batch.columns):
                page_id, address, content, first = (v.as_py() for v in values)
                name = "" if page_id is None else str(page_id)
                for bundle in writer.add(name, record(page_id, address, content, first)):
                    yield pa.RecordBatch.from_pylist([bundle], schema)
        if writer.open or writer.frames:
            yield pa.RecordBatch.from_pylist([writer.finish()], schema)

    return written(rows.mapInArrow(run, BUNDLE_SCHEMA), "warc-bundles")


def read_bundles(bundles: DataFrame) -> DataFrame:
    """One row per archived record, parsed from the bundles' content.

    ``payload`` is NULL for revisits; size and digest are those of the full payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for value in batch.column(0):
                content = value.as_py()
                for start, packed in frames_of(content):
                    data, at, rows = unpack.decompress(content[start:start + packed]), 0, []
                    while at < len(data):
                        headers, block, at = parse_record(data, at)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        revisit = headers["WARC-Type"] == "revisit"
                        rows.append({
                            "record_id": headers["WARC-Record-ID"][10:-1] or None,
                            "url": headers.get("WARC-Target-URI"), "payload_bytes": size,
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": headers["WARC-Type"],
                            "refers_to": headers["WARC-Refers-To"][10:-1] if revisit else None,
                            "payload": None if revisit else payload})
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(
                        [("record_id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                         ("payload_digest", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.string()), ("payload", pa.binary())]))

    return bundles.select("content").mapInArrow(
        run, "record_id string, url string, payload_bytes long, payload_digest string, "
             "record_type string, refers_to string, payload binary")
