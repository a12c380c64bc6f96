"""Token ids in files that give any token without decoding a block.

An id is cut into bytes, lowest first. Level 0 of a file holds the lowest byte
of every id and one bit that says whether the id goes on; level 1 holds the
next byte of those that do, and so on. A count of set bits before every 64th
bit leads from a position on one level to its place on the next, so reading
token ``i`` touches one byte, one bitmap word and one count for each level.

File layout, little-endian: the header ``<8s3q`` (magic, documents, tokens,
levels), the length of each level (int64), document ids (int64), offsets of
documents in tokens (int64, one more than documents), then for each level its
bytes, its bitmap (uint64) and its counts (uint32), each padded to 8 bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.files import open_file, spread_files, write_new
from blotter.llm.tokens import encoder
from blotter.llm.words import slices
from blotter.session import new_folder

MAGIC = b"TOKDAC1\n"
HEADER = struct.Struct("<8s3q")
FILE_BYTES = 16 << 20


def _padded(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return raw + bytes(-len(raw) % 8)


def pack_ids(doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of a token file."""
    sizes, parts, rest = [], [], ids.astype(np.uint32)
    while len(rest) or not sizes:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bitmap = np.frombuffer(bits.tobytes() + bytes(-len(bits) % 8), np.uint64)
        counts = np.cumsum(np.bitwise_count(bitmap), dtype=np.uint32) - np.bitwise_count(bitmap)
        sizes.append(len(rest))
        parts += [_padded((rest & 0xFF).astype(np.uint8)), _padded(bitmap), _padded(counts.astype(np.uint32))]
        rest = rest[more] >> 8
    return [HEADER.pack(MAGIC, len(doc_ids), len(ids), len(sizes)), np.array(sizes, np.int64).tobytes(),
            doc_ids.astype(np.int64).tobytes(), offsets.astype(np.int64).tobytes(), *parts]


class TokenFile:
    """Random access to a token file."""

    def __init__(self, location: str):
        self._file = open_file(location)
        magic, self.n_docs, self.n_tokens, levels = HEADER.unpack(self._file.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError(f"{location} is not a token file")
        at = HEADER.size
        sizes = self._read(np.int64, at, 0, levels)
        at += 8 * levels
        self._docs, self._offsets = at, at + 8 * self.n_docs
        at = self._offsets + 8 * (self.n_docs + 1)
        self._levels = []
        for n in sizes.tolist():
            words = -(-n // 64)
            bitmap = at + n + -n % 8
            self._levels.append((at, bitmap, bitmap + 8 * words))
            at = bitmap + 8 * words + 4 * words + (-4 * words) % 8

    def _read(self, kind: type, base: int, start: int, stop: int) -> np.ndarray:
        size = np.dtype(kind).itemsize
        return np.frombuffer(self._file.read_at((stop - start) * size, base + start * size), kind)

    def doc_ids(self) -> np.ndarray:
        return self._read(np.int64, self._docs, 0, self.n_docs)

    def offsets(self) -> np.ndarray:
        return self._read(np.int64, self._offsets, 0, self.n_docs + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (not included), in order."""
        return self._span(0, start, stop) if stop > start else np.zeros(0, np.uint32)

    def _span(self, level: int, start: int, stop: int) -> np.ndarray:
        chunks, bitmap, counts = self._levels[level]
        ids = self._read(np.uint8, chunks, start, stop).astype(np.uint32)
        word = start // 64
        bits = np.unpackbits(self._read(np.uint64, bitmap, word, (stop - 1) // 64 + 1).view(np.uint8),
                             bitorder="little").astype(bool)
        more = bits[start - 64 * word:stop - 64 * word]
        if more.any():
            above = int(self._read(np.uint32, counts, word, word + 1)[0]) + int(bits[:start - 64 * word].sum())
            ids[more] |= self._span(level + 1, above, above + int(more.sum())) << np.uint32(8)
        return ids

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every text to token files in ascending ``doc_id`` order.

    Returns one row per file: ``location``, ``first_doc``, ``n_docs``,
    ``n_tokens`` and ``start``, the tokens of all files before it. A null text
    is empty and has only ``end_id``. Rows with equal ids stay side by side,
    ordered by text. A null id is stored as the smallest integer. An empty
    table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(_joined(batches), "text", FILE_BYTES):
            offsets, ids = [np.zeros(1, np.int64)], []
            for part in slices(iter([batch]), "text"):
                found, ends = encode(part["text"], end_id)
                ids.append(found)
                offsets.append(ends[1:] + offsets[-1][-1])
            numbers, ids = batch["doc_id"].to_numpy(zero_copy_only=False), np.concatenate(ids)
            location = write_new(folder, "tokens", pack_ids(numbers, np.concatenate(offsets), ids))
            yield pa.RecordBatch.from_pydict({
                "location": [location], "first_doc": [int(numbers[0])], "n_docs": [len(numbers)],
                "n_tokens": [len(ids)]})

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("doc_id"),
                       F.col(text).alias("text"))
    files = (rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
             .mapInArrow(write, "location string, first_doc long, n_docs long, n_tokens long")
             .withColumn("nth", F.monotonically_increasing_id()))
    listed = f"{folder}/files"
    files.write.parquet(listed)
    before = Window.orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(listed)
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("nth"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about FILE_BYTES, so that small Arrow batches share a file."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= FILE_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def read_documents(files: DataFrame) -> DataFrame:
    """Read token files back: for each document its id, the tokens before it in
    all files, its tokens and the CRC-32 of their little-endian 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["location"])
                offsets, ids = file.offsets(), file.tokens(0, file.n_tokens)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": file.doc_ids(), "start": offsets[:-1] + row["start"], "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                                  for a, b in zip(offsets[:-1], offsets[1:])]})
                file.close()

    return spread_files(files.select("location", "start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
