"""Web archives as seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own; a seek table at the end of each
bundle (in a skippable frame, so that any Zstandard reader takes the bundle as one WARC file) gives
every frame's sizes, and an index maps record ids to their place inside a frame. One record can so
be read without the rest of its bundle. Bundles are rows of a Parquet table: Spark's committed writes
keep them whole when executors are lost, on any file system.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.llm.batches import map_batches
from fleetcare.session import run_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.list_(pa.struct([("record_id", pa.int64()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]))
CONTROL = re.compile(r"[\x00-\x20\x7f]")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def urn(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def id_of(value: str) -> int | None:
    number = value.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode("ascii")
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {urn(record_id)}", f"WARC-Date: {date}",
        "WARC-Target-URI: " + CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url or ""), f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        *([f"WARC-Refers-To: {urn(refers_to)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one WARC record; raises ValueError if a payload doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or digest_of(payload) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "record_id": id_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": id_of(fields["WARC-Refers-To"]) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


class Bundle:
    """Collects records into frames of about ``frame_bytes``, each compressed on its own."""

    def __init__(self, frame_bytes: int, level: int = 3) -> None:
        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor(level=level)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[dict] = []
        self.pending: list[bytes] = []
        self.filled = self.stored = 0

    def add(self, record_id: int | None, data: bytes) -> None:
        self.index.append({"record_id": record_id, "frame": len(self.frames), "start": self.filled, "length": len(data)})
        self.pending.append(data)
        self.filled += len(data)
        if self.filled >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        if self.pending:
            frame = self.compressor.compress(b"".join(self.pending))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.filled))
            self.stored += len(frame)
            self.pending, self.filled = [], 0

    def content(self) -> bytes:
        self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table


def frame_places(content: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the seek table at the bundle's end."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    places, at = [], 0
    for size, _ in struct.iter_unpack("<II", content[-9 - 8 * count : -9]):
        places.append((at, size))
        at += size
    return places


def read_record(content: bytes, entry: dict) -> dict:
    """One record of a bundle by its index entry; only its own frame is decompressed."""
    start, size = frame_places(content)[entry["frame"]]
    data = zstandard.ZstdDecompressor().decompress(content[start : start + size])
    return parse(data[entry["start"] : entry["start"] + entry["length"]])


def revisits(pages: DataFrame) -> DataFrame:
    """For each record (``id``, ``digest``) whose payload a record with a larger id repeats: that
    record's id. Equal payloads meet as digests, after partial aggregation."""
    digests = pages.select("id", F.sha1("payload").alias("digest"))
    last = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return digests.join(last, "digest").filter(F.col("id") < F.col("refers_to")).select("id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20, bundle_bytes: int = 8 << 20) -> None:
    """Write one WARC record per page to a new table of bundles at ``path``.

    Of pages with equal payloads the one with the largest id is stored as the response, the others
    as revisits of it. A null page has an empty payload; pages without an id are always responses;
    repeated rows get a record each; other columns are not stored. ``date`` is the capture date."""

    def bundles(batches):
        bundle = Bundle(frame_bytes)
        row = lambda b: pa.RecordBatch.from_arrays([pa.array([b.content()], pa.binary()), pa.array([b.index], INDEX)], names=["content", "index"])
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*batch.columns):
                record_id = record_id.as_py()
                bundle.add(record_id, record(record_id, url.as_py(), payload.as_py(), refers_to.as_py(), date))
                if bundle.stored >= bundle_bytes:
                    yield row(bundle)
                    bundle = Bundle(frame_bytes)
        if bundle.index:
            yield row(bundle)

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    known = revisits(rows).withColumnsRenamed({"id": "known_id", "digest": "known_digest"})
    records = rows.join(known, (F.col("id") == F.col("known_id")) & (F.sha1("payload") == F.col("known_digest")), "left").select("id", "url", "payload", "refers_to")
    map_batches(records, bundles, "content binary, index array<struct<record_id:long,frame:int,start:long,length:long>>").write.option("compression", "none").parquet(path)


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Every record of an archive, its payload checked against its digest: ``record_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and, if asked for, ``payload``."""
    fields = [("record_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema(fields + [("payload", pa.binary())] * payloads)

    def records(batches):
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for content, index in zip(*batch.columns):
                content, by_frame = content.as_py(), {}
                for entry in index.as_py():
                    by_frame.setdefault(entry["frame"], []).append(entry)
                for frame, (start, size) in enumerate(frame_places(content)):
                    data = reader.decompress(content[start : start + size])
                    parsed = [parse(data[e["start"] : e["start"] + e["length"]]) for e in by_frame[frame]]
                    yield pa.RecordBatch.from_pylist([{name: p[name] for name in schema.names} for p in parsed], schema)

    columns = "record_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return map_batches(spark.read.parquet(path).select("content", "index"), records, columns + ", payload binary" * payloads)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the archive back: one row per record."""
    path = run_dir(spark, "page_archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
