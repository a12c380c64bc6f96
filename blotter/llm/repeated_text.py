"""Removing passages that occur more than once in a collection.

A window of words counts as repeated if the same words start anywhere else.
Every window belongs to the smallest hash among its short word sequences, its
anchor, so equal windows share an anchor wherever they are. Consecutive windows
with one anchor form a stretch. Only stretches whose anchor occurs again are
kept, equal ones are merged, and the rest is dealt out by anchor to shards,
each with a compressed FM-index that all stretches of the shard are searched in.
Where too many different stretches share an anchor for one index, their windows
are dealt out by a hash of all their words and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.word_index import MAX_PATTERN, WordIndex, repeated_windows
from blotter.llm.words import (SLICE_BYTES, Words, mixed, sequence_hashes, slices, sliding, split_words, window_starts,
                               word_hashes)
from blotter.session import new_folder

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000
#: Stretches of an anchor with more of them than this are dealt out by a second hash as well.
HOT_ANCHOR = 20_000
#: Shard numbers with more distinct stretches than this do not go into an index. What is
#: held when such a number begins has less than SHARD_WORDS, so both fit into MAX_SYMBOLS.
INDEXED_STRETCHES = SHARD_WORDS // MAX_PATTERN


def row_key() -> Column:
    """Tells rows apart by id and text; rows equal in both have equal results."""
    return F.xxhash64("doc_id", "text")


def _stretches(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, first window, number of windows and text of every stretch, and
    whether the anchor occurs more than once in the text."""
    grams = np.full(len(hashes), np.iinfo(np.uint64).max)
    whole = np.arange(max(len(hashes) - ANCHOR_WORDS + 1, 0))
    grams[whole] = sequence_hashes(hashes, whole, whole + ANCHOR_WORDS)
    starts = window_starts(words.first, window)
    anchors = sliding(grams, window - ANCHOR_WORDS + 1, np.minimum)[starts]
    text = np.searchsorted(words.first, starts, "right") - 1
    first = _runs(starts, text, anchors, MAX_PATTERN - window)
    salt = mixed(np.arange(len(words.first), dtype=np.uint64))
    in_text = np.sort(grams ^ np.repeat(salt[:-1], np.diff(words.first)))
    twice = in_text[:-1][in_text[1:] == in_text[:-1]]
    again = np.isin(anchors[first] ^ salt[text[first]], twice)
    return anchors[first], starts[first], np.diff(np.append(first, len(starts))), text[first], again


def _runs(starts: np.ndarray, text: np.ndarray, value: np.ndarray, longest: int) -> np.ndarray:
    """Where runs of one text and value begin, none longer than ``longest``."""
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    place = np.arange(len(starts))
    since = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.flatnonzero(since % longest == 0)


def find_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``key`` (see ``row_key``), ``first`` and ``stop``: words, from 0, inside repeated windows.

    Null texts and texts with fewer words than ``window`` have none. Copies
    repeat each other, so all of them are covered. Ranges may overlap.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "repeated-text")
    keyed = docs.select(row_key().alias("key"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"])
            anchor, start, count, text, again = _stretches(words, word_hashes(words), window)
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"].take(pa.array(text)), "anchor": anchor.view(np.int64),
                "start": (start - words.first[text]).astype(np.int32), "windows": count.astype(np.int32), "again": again})

    keyed.mapInArrow(anchors, "key long, anchor long, start int, windows int, again boolean").write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    again = found.groupBy("anchor").agg(F.count("*").alias("times"), F.max("again").alias("again")).where("times > 1 or again")
    wanted = (found.join(again.select("anchor", (F.col("times") > HOT_ANCHOR).alias("hot")), "anchor")
              .groupBy("key").agg(F.collect_set(F.struct("start", "windows", "anchor", "hot")).alias("stretches")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"])
            hashes = word_hashes(words)
            lists = batch["stretches"]
            of = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            part = {f.name: lists.flatten().field(i).to_numpy(zero_copy_only=False)
                    for i, f in enumerate(lists.type.value_type)}
            start, count = part["start"] + words.first[of], part["windows"]
            shard, hot = part["anchor"].view(np.uint64), part["hot"].astype(bool)
            if hot.any():
                # Windows at the edge of a common passage differ in their other words.
                each = np.repeat(np.flatnonzero(hot), count[hot])
                at = np.repeat(start[hot] - np.cumsum(count[hot]) + count[hot], count[hot]) + np.arange(len(each))
                second = sliding(hashes, window, np.maximum)[at]
                first = _runs(at, each, second, MAX_PATTERN)
                sizes = np.diff(np.append(first, len(at)))
                shard = np.concatenate([shard[~hot], mixed(shard[each[first]] ^ second[first])])
                start, count = np.concatenate([start[~hot], at[first]]), np.concatenate([count[~hot], sizes])
                of = np.concatenate([of[~hot], of[each[first]]])
            stop = start + count + window - 1
            raw = words.data.tobytes()
            texts = [raw[a:b] for a, b in zip(words.start[start].tolist(), words.end[stop - 1].tolist())]
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"].take(pa.array(of)), "start": (start - words.first[of]).astype(np.int32),
                "shard": shard.view(np.int64), "same": sequence_hashes(hashes, start, stop).view(np.int64),
                "words": pa.array(texts, pa.binary())})

    (keyed.join(wanted, "key").mapInArrow(cut, "key long, start int, shard long, same long, words binary")
     .write.option("compression", "zstd").parquet(f"{folder}/stretches"))
    stretches = spark.read.parquet(f"{folder}/stretches")
    distinct = stretches.groupBy("shard", "same").agg(F.first("words").alias("words"), F.count("*").alias("times"))
    sizes = stretches.groupBy("shard", "same").agg(F.lit(1).alias("one")).groupBy("shard").agg(F.count("*").alias("n"))
    sizes.where(F.col("n") > INDEXED_STRETCHES).select("shard").write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches):
            yield _search_shard(rows, window)

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words", SLICE_BYTES // 8):
            words = split_words(batch["words"].cast(pa.string()))
            starts = window_starts(words.first, window)
            of = np.searchsorted(words.first, starts, "right") - 1
            rows = batch.select(["shard", "same", "times"]).take(pa.array(of))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array((starts - words.first[of]).astype(np.int32)),
                 pa.array(sequence_hashes(word_hashes(words), starts, starts + window).view(np.int64))],
                ["shard", "same", "times", "first", "window"])

    runs = (distinct.join(large, "shard", "left_anti").repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "shard long, same long, first int, stop int"))
    if not large.isEmpty():
        single = (distinct.join(large, "shard", "left_semi")
                  .mapInArrow(single_windows, "shard long, same long, times long, first int, window long"))
        repeated = single.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
        runs = runs.union(single.join(repeated, "window", "left_semi")
                          .select("shard", "same", "first", (F.col("first") + window).alias("stop")))
    return (stretches.select("key", "start", "shard", "same").join(runs, ["shard", "same"])
            .select("key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("stop")).alias("stop")))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in groups of about SHARD_WORDS words, with all rows of a shard number together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches, "words", SLICE_BYTES // 8):
        shard = batch["shard"].to_numpy()
        if size and size + batch.num_rows * MAX_PATTERN >= SHARD_WORDS:
            # The first rows may go on with the shard number that was held.
            same = int(np.searchsorted(shard != held[-1]["shard"][-1].as_py(), True))
            if same < len(shard):
                yield pa.concat_batches([*held, batch.slice(0, same)])
                held, size, batch = [], 0, batch.slice(same)
        held.append(batch)
        size += batch.num_rows * MAX_PATTERN
    if held:
        yield pa.concat_batches(held)


def _search_shard(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Runs of repeated words in each distinct stretch."""
    words = split_words(rows["words"].cast(pa.string()))
    symbols = pd.factorize(word_hashes(words))[0] + 1
    sizes = np.diff(words.first)
    text = np.zeros(len(symbols) + len(sizes), np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols
    first = words.first[:-1] + np.arange(len(sizes))
    copied = rows["times"].to_numpy() > 1
    found = repeated_windows(WordIndex(text), text, first[~copied], sizes[~copied] - window + 1, window)
    whole = sizes[copied] - window + 1
    found[np.repeat(first[copied] - np.cumsum(whole) + whole, whole) + np.arange(whole.sum())] = True
    edges = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    of = np.searchsorted(first, begin, "right") - 1
    return pa.RecordBatch.from_pydict({
        "shard": rows["shard"].take(pa.array(of)), "same": rows["same"].take(pa.array(of)),
        "first": (begin - first[of]).astype(np.int32), "stop": (end - first[of] + window - 1).astype(np.int32)})


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All rows with repeated passages cut out of ``text``, and two more columns:
    ``n_words`` before the cut and ``n_removed``.

    A kept word keeps the white space after it. Texts without repeats, and null
    ones, stay as they are. Every occurrence goes, the first one too.
    """
    ranges = find_repeats(docs, window).groupBy("key").agg(F.collect_set(F.struct("first", "stop")).alias("repeats"))
    columns = [c for c in docs.columns if c != "text"]
    rows = (docs.select(row_key().alias("key"), F.struct(*columns).alias("rest"), "text").join(ranges, "key", "left")
            .select("rest", "text", "repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"])
            counts, removed, texts = np.diff(words.first), np.zeros(len(batch), np.int64), batch["text"].to_pylist()
            for i, ranges in enumerate(batch["repeats"].to_pylist()):
                if not ranges:
                    continue
                gone = np.zeros(counts[i] + 1, np.int64)
                for r in ranges:
                    gone[r["first"]] += 1
                    gone[r["stop"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                removed[i] = gone.sum()
                start = words.start[words.first[i]:words.first[i + 1]] - words.start[words.first[i]]
                raw = texts[i].lstrip(" \t\n\r\x0b\x0c").encode()
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                start = np.append(start, len(raw))
                texts[i] = b"".join(raw[start[a]:start[b]] for a, b in edges.reshape(-1, 2)).decode()
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(texts, pa.string()), pa.array(counts), pa.array(removed)],
                ["rest", "text", "n_words", "n_removed"])

    rest = rows.schema["rest"].dataType.simpleString()
    done = rows.mapInArrow(remove, f"rest {rest}, text string, n_words long, n_removed long")
    return done.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns],
                       "n_words", "n_removed")
