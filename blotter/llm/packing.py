"""Packing tokenised documents into sequences of a fixed length.

Best fit in rounds: every task packs the pieces it holds, bins that are nearly
full are done, and the others meet in fewer tasks as items of the next round.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import encoder
from blotter.llm.words import slices
from blotter.session import new_folder

SEQUENCE_TOKENS = 4096
#: Bins with at most this many free tokens are done.
NEARLY_FULL = 8
#: Pieces that a task of the first round packs, and tasks that meet in one of the next.
TASK_PIECES = 50_000
FAN_IN = 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every document with ``end_id`` after them, cut into pieces
    of ``size`` tokens; only the last piece of a document may be shorter.

    Null and empty texts are one piece of one token. Repeated rows are packed
    each on their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(batches, "text"):
            ids, offsets = encode(batch["text"], end_id)
            lengths = np.diff(offsets)
            pieces = -(-lengths // size)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(size, lengths[doc] - start)
            at, raw = offsets[doc] + start, ids.astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": [zlib.crc32(raw[a:a + n]) for a, n in zip(at, length)]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: dict[int, list[int]] = {}
    free: list[int] = []
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        k = bisect_left(free, n)
        if k < len(free):
            left = free[k]
            b = room[left].pop()
            if not room[left]:
                del room[left], free[k]
        else:
            left, b, made = size, made, made + 1
        bins[i], offsets[i] = b, size - left
        left -= n
        if left:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append(b)
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Every piece gets a place and none is cut. An empty table stays empty.
    Rounds go on until one task holds all bins that still have room, or a
    round no longer joins any.
    """
    spark, folder = pieces.sparkSession, new_folder(pieces.sparkSession, "packing")

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        items, first = np.unique(rows["sequence_id"].to_numpy(), return_index=True)
        item = np.searchsorted(items, rows["sequence_id"].to_numpy())
        bins, offsets = best_fit(rows["filled"].to_numpy()[first], size)
        names = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(names, bins, items)
        filled = np.bincount(bins, rows["filled"].to_numpy()[first]).astype(np.int64)
        rows["sequence_id"], rows["offset"] = names[bins[item]], rows["offset"] + offsets[item]
        rows["filled"] = filled[bins[item]]
        yield rows

    schema = f"{PIECES}, sequence_id long, offset long, filled long"
    pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
                        "filled": F.col("length")}).write.parquet(f"{folder}/round-0")
    waiting, done, bins, nth = spark.read.schema(schema).parquet(f"{folder}/round-0"), [], None, 0
    tasks = -(-waiting.count() // TASK_PIECES)
    while tasks:
        nth += 1
        spread = waiting.repartition(tasks, F.xxhash64("sequence_id", F.lit(nth)))
        spread.mapInPandas(fit, schema).write.parquet(f"{folder}/round-{nth}")
        packed = spark.read.schema(schema).parquet(f"{folder}/round-{nth}")
        last, before = tasks == 1, bins
        bins = packed.where(F.col("filled") < size - NEARLY_FULL).where("offset = 0").count()
        last = last or bins == 0 or bins == before
        done.append(packed if last else packed.where(F.col("filled") >= size - NEARLY_FULL))
        waiting = packed.where(F.col("filled") < size - NEARLY_FULL)
        tasks = 0 if last else -(-tasks // FAN_IN)
    result = done[0] if done else waiting
    for part in done[1:]:
        result = result.union(part)
    return result.drop("filled")
