"""WARC archives in seekable Zstandard files.

Records are grouped into independently compressed frames. A seek table in a skippable frame at the
end of each file gives the size of every frame, so one record can be read with two small reads.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, functions as F

from aerocast.llm.storage import fresh_path, small_side, stored

#: Bytes of records that a frame should hold before compression.
FRAME_BYTES = 1 << 20
#: Smaller payloads are always stored in full.
LEAST_REVISIT = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "file string, page_id long, frame int, offset long, length long"


def filesystem(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path in it."""
    if uri.startswith("file:"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds its payload instead of storing it."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the record at ``at``, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = end + 4
    after = block + int(head["Content-Length"])
    return head, data[data.index(b"\r\n\r\n", block) + 4 : after], after + 4


class SeekableWriter:
    """Writes frames one after the other, then the seek table."""

    def __init__(self, out: pa.NativeFile) -> None:
        self.out, self.sizes = out, []

    def frame(self, data: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.sizes.append((len(packed), len(data)))

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame begins and its compressed size."""
    end = file.size()
    file.seek(end - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    file.seek(end - 9 - 8 * n)
    sizes = [size for size, _ in struct.iter_unpack("<II", file.read(8 * n))]
    return [(sum_before, size) for sum_before, size in zip(_sums(sizes), sizes)]


def _sums(sizes: list[int]) -> Iterator[int]:
    at = 0
    for size in sizes:
        yield at
        at += size


def read_frame(file: pa.NativeFile, place: tuple[int, int]) -> bytes:
    file.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(file.read(place[1]))


def read_record(uri: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, given its place in the index."""
    fs, path = filesystem(uri)
    with fs.open_input_file(path) as file:
        return parse(read_frame(file, seek_table(file)[frame]), offset)[:2]


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes every page as a record and returns the index: file, page, frame, offset in it, length.

    Of pages with equal payloads of at least 1000 bytes the one with the largest key holds the
    payload, and the others are revisits of it. All records bear the time at which the writing began. A null page is an empty payload. The index lists
    only files of tasks that succeeded; what a lost task wrote is never read.
    """
    folder, date = fresh_path(pages.sparkSession, "archives"), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    fs, path = filesystem(folder)
    fs.create_dir(path)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    long = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    copies = long.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(small_side(stored(copies, "copies")), "digest", "left")
    refers = F.when((F.octet_length("html") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, writer, held, size, index = f"{folder}/{uuid.uuid4().hex}.warc.zst", None, [], 0, []
        for batch in batches:
            for page_id, link, text, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    fs, path = filesystem(uri)
                    writer = SeekableWriter(fs.open_output_stream(path, compression=None))
                data = record(page_id, link, text.encode(), refers_to, digest, date)
                index.append((uri, page_id, len(writer.sizes), size, len(data)))
                held.append(data)
                size += len(data)
                if size >= FRAME_BYTES:
                    writer.frame(b"".join(held))
                    held, size = [], 0
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["file", "page_id", "frame", "offset", "length"])
                index = []
        if writer is not None:
            if held:
                writer.frame(b"".join(held))
            writer.close()

    return stored(rows.select("page_id", "url", "html", "digest", refers.alias("refers_to")).mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the files in an index: page, record type, digest, length and payload.

    Each file is one task's work and is read a frame at a time. Revisits have no payload of their
    own. The digest of a stored payload is computed anew from what was read.
    """
    kind = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    names = ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]

    def page(urn: str | None) -> int | None:
        number = (urn or "<urn:page:>")[10:-1]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                fs, path = filesystem(uri)
                with fs.open_input_file(path) as file:
                    for place in seek_table(file):
                        data, at, rows = read_frame(file, place), 0, []
                        while at < len(data):
                            head, payload, at = parse(data, at)
                            revisit = head["WARC-Type"] == "revisit"
                            digest = head["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()
                            size = int(head["X-Payload-Length"]) if revisit else len(payload)
                            rows.append((page(head["WARC-Record-ID"]), head["WARC-Type"], digest, size, page(head.get("WARC-Refers-To")), None if revisit else payload))
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = index.select("file").distinct()
    return files.repartition(F.col("file")).mapInArrow(read, kind)
