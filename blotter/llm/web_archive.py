"""Web pages as WARC records in seekable Zstandard archives.

Records are put into frames that unpack on their own. A skippable frame at the
end lists the sizes of all frames, and the index maps each record to its frame
and its place in the unpacked frame, so one record is read by unpacking one
frame. Pages with a payload that another page has too become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.files import open_file, spread_files, write_new
from blotter.llm.words import slices
from blotter.session import new_folder

FRAME_BYTES = 256 << 10
ARCHIVE_BYTES = 32 << 20
DATE = "1970-01-01T00:00:00Z"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, location string, frame int, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload."""
    name = "response" if refers_to is None else "revisit"
    block = HTTP + payload if refers_to is None else HTTP
    fields = [("WARC-Type", name), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", DATE),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and the offset after the record."""
    head = data.index(b"\r\n\r\n", offset)
    fields = dict(line.split(": ", 1) for line in data[offset:head].decode().split("\r\n")[1:])
    end = head + 4 + int(fields["Content-Length"])
    return fields, data[data.index(b"\r\n\r\n", head + 4, end) + 4:end], end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: packed and unpacked size of every frame before it."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class Archive:
    """Reads frames of an archive by number."""

    def __init__(self, location: str):
        self._file = open_file(location)
        size = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{location} has no seek table")
        sizes = list(struct.iter_unpack("<II", self._file.read_at(8 * count, size - 9 - 8 * count)))
        self.places, at = [], 0
        for packed, unpacked in sizes:
            self.places.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        import zstandard

        at, packed, unpacked = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=unpacked)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        return parse_record(self.frame(frame), offset)[:2]

    def close(self) -> None:
        self._file.close()


def page_roles(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id with the same payload, or null
    for that page itself and for payloads under ``min_revisit_bytes``.

    A null html is an empty payload. A page without an id is never referred to."""
    # Only digests move; pages meet their role again by id and digest.
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    ids = keyed.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    shared = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    roles = ids.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return keyed.join(roles, ["page_id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a record and return the index, one row per record."""
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "web-archives")

    def archive(index: list[tuple], parts: list[bytes]) -> pa.RecordBatch:
        location = write_new(folder, "pages", parts)
        columns = list(zip(*index))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array([location] * len(index)), pa.array(columns[1], pa.int32()),
             pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
            ["page_id", "location", "frame", "offset", "length"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        index, parts, sizes, frame = [], [], [], b""
        held: list[bytes] = []

        def close_frame() -> None:
            frame = b"".join(held)
            parts.append(pack(frame))
            sizes.append((len(parts[-1]), len(frame)))
            held.clear()

        filled = written = 0
        for batch in slices(batches, "html"):
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                payload = html.encode()
                record = warc_record(page_id, url, payload, payload_digest(payload), refers_to)
                index.append((page_id, len(sizes), filled, len(record)))
                held.append(record)
                filled += len(record)
                if filled >= FRAME_BYTES:
                    written, filled = written + filled, 0
                    close_frame()
                if written >= ARCHIVE_BYTES:
                    yield archive(index, [*parts, seek_table(sizes)])
                    index, written = [], 0
                    parts.clear()
                    sizes.clear()
        if index:
            if held:
                close_frame()
            yield archive(index, [*parts, seek_table(sizes)])

    listed = f"{folder}/index"
    page_roles(pages, min_revisit_bytes).mapInArrow(write, INDEX).write.parquet(listed)
    return spark.read.parquet(listed)


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the indexed archives.

    Length and digest of a response come from its payload, and reading stops
    when the header says otherwise. A revisit has no payload of its own; its
    header describes the one it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch["location"].to_pylist():
                archive, rows = Archive(location), []
                for number in range(len(archive.places)):
                    data, at = archive.frame(number), 0
                    while at < len(data):
                        fields, payload, at = parse_record(data, at)
                        told = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and told != (len(payload), payload_digest(payload)):
                            raise ValueError(f"{location}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), *told,
                                     fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
                archive.close()
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 [c.split()[0] for c in RECORD.split(", ")])

    return spread_files(index.select("location").distinct()).mapInArrow(read, RECORD)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None
