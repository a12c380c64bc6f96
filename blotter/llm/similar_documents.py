"""Groups of near-duplicate documents: an exact Jaccard join of shingle sets.

A document can only have a partner if enough of its shingles occur in other
documents. That is counted first, over all shingles of all documents, and
leaves few documents to compare. Their shingles are ordered by rarity; two
similar sets must share one of their first shingles, which splits them into
clusters, and each cluster is joined by walking prefix trees (see ``clusters``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.clusters import connecting_links
from blotter.llm.components import connected_components
from blotter.llm.repeated_text import row_key
from blotter.llm.set_trie import SetTrie
from blotter.llm.words import sequence_hashes, slices, split_words, window_starts, word_hashes
from blotter.operators.broadcast import broadcast_bounded
from blotter.session import new_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80
IN_SEVERAL = 0xFFFF
# Hashing takes some 40 bytes of memory for each byte of text.
HASHED_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``length``-word shingles of each text, A-Z as a-z.

    Fewer words make one shingle; null and blank texts have an empty set."""
    whole = iter([pa.RecordBatch.from_arrays([texts], ["text"])])
    return [s for part in slices(whole, "text", HASHED_BYTES) for s in _shingles(part["text"], length)]


def _shingles(texts: pa.Array, length: int) -> list[np.ndarray]:
    words = split_words(texts)
    hashes, counts = word_hashes(words, lower=True), np.diff(words.first)
    starts = window_starts(words.first, length)
    grams = sequence_hashes(hashes, starts, starts + length)
    ends = np.cumsum(np.maximum(counts - length + 1, 0))
    short = (counts > 0) & (counts < length)
    whole = iter(sequence_hashes(hashes, words.first[:-1][short], words.first[1:][short]))
    return [np.array([next(whole)]) if s else np.unique(grams[a:b])
            for s, a, b in zip(short, np.append(0, ends[:-1]), ends)]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    ends = np.cumsum([len(s) for s in sets])
    return sequence_hashes(np.concatenate(sets), np.append(0, ends[:-1]), ends).view(np.int64)


def similar_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more, and a component is what links connect, named by its
    smallest id, or null if none of its documents has one. Texts without words
    are linked with nothing, not even each other.
    """
    named = _components(docs, shingle, percent)
    smallest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _components(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``key`` (see ``row_key``), ``doc_id``, number of shingles ``n`` and ``component`` of every row.

    Equal sets are compared once, however many documents have them.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "similar-documents")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block of documents: its shingles by bucket; bucket -1 has the documents."""
        # Blocks may hold the same texts, so they are numbered by task and place in it.
        for block, batch in enumerate(slices(batches, "text"), TaskContext.get().partitionId() << 32):
            sets = [s for s in shingle_sets(batch["text"], shingle)]
            ids, sizes = _set_ids(sets), np.array([len(s) for s in sets])
            _, first = np.unique(ids, return_index=True)  # copies within the block count as one
            copied = np.bincount(np.searchsorted(np.sort(ids[first]), ids), minlength=len(first)) > 1
            order = np.argsort(ids[first])
            one, copied = first[order], copied
            flat = np.concatenate([sets[i] for i in one])
            of = np.repeat(one, sizes[one])
            several = np.repeat(copied, sizes[one])
            order = np.argsort(flat)
            flat, of, several = flat[order], of[order], several[order]
            new = np.ones(len(flat), bool)
            new[1:] = flat[1:] != flat[:-1]
            at = np.flatnonzero(new)
            times = np.diff(np.append(at, len(flat)))
            shared = np.repeat(times > 1, times) | several
            known = np.bincount(of[shared], minlength=len(sets))
            flagged = np.maximum.reduceat(shared, at) if len(at) else shared
            place = np.where(flagged, IN_SEVERAL, of[at]).astype(np.uint16)
            bucket = (flat[at] % np.uint64(buckets)).astype(np.int64)
            # Half of the hash is enough: shingles taken for equal only leave more documents to compare.
            half = (flat[at] >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            half, place = half[order], place[order]
            parts = [half[a:b].tobytes() + place[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            base = np.stack([batch["key"].to_numpy(), batch["doc_id"].fill_null(0).to_numpy(),
                             batch["doc_id"].is_null().to_numpy(zero_copy_only=False), ids, sizes, known]).astype(np.int64).tobytes()
            yield pa.RecordBatch.from_pydict({
                "block": [block] * (buckets + 1), "bucket": np.arange(-1, buckets), "data": [base, *parts]})

    # Blocks hold fewer documents than the place of a document can number.
    (rows.mapInArrow(_small(spread), "block long, bucket long, data binary").write.parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")

    def elsewhere(table: pa.Table) -> pa.Table:
        """For one bucket: how many shingles of each document are in other blocks too."""
        entries = table["data"].to_pylist()
        lengths = [len(d) // 6 for d in entries]
        half = np.concatenate([np.frombuffer(d, np.uint32, n) for d, n in zip(entries, lengths)])
        places = np.concatenate([np.frombuffer(d, np.uint16, n, 4 * n) for d, n in zip(entries, lengths)])
        block = np.repeat(np.arange(len(entries)), lengths)
        order = np.argsort(half, kind="stable")
        key = half[order]
        same = np.zeros(len(half), bool)
        same[1:] = key[1:] == key[:-1]
        same[:-1] |= same[1:]
        place = places[order].astype(np.int64)
        counted = same & (place != IN_SEVERAL)
        pairs, times = np.unique(block[order][counted] << 16 | place[counted], return_counts=True)
        of = pairs >> 16
        edges = np.searchsorted(of, np.arange(len(entries) + 1))
        data = [np.stack([pairs[a:b] & IN_SEVERAL, times[a:b]]).astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"block": table["block"], "data": pa.array(data, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        """For one block: documents with their shingles that occur in others."""
        bucket, data = table["bucket"].to_pylist(), table["data"].to_pylist()
        key, doc_id, no_id, set_id, n, known = np.frombuffer(data[bucket.index(-1)], np.int64).reshape(6, -1)
        known = known.copy()
        for b, d in zip(bucket, data):
            if b != -1:
                place, times = np.frombuffer(d, np.uint32).reshape(2, -1).astype(np.int64)
                known[place] += times
        return pa.table({"key": key, "doc_id": pa.array(doc_id, mask=no_id == 1), "set_id": set_id, "n": n, "known": known})

    counts = (blocks.where("bucket >= 0").where(F.octet_length("data") > 0).groupBy("bucket")
              .applyInArrow(elsewhere, "block long, data binary").where(F.octet_length("data") > 0))
    (blocks.where("bucket = -1").union(counts.select("block", F.lit(0).cast("long"), "data")).groupBy("block")
     .applyInArrow(total, "key long, doc_id long, set_id long, n long, known long").write.parquet(f"{folder}/documents"))
    documents = spark.read.parquet(f"{folder}/documents")
    # Equal sets have one component; of each, one document stands for all.
    able = (documents.where("n > 0").groupBy("set_id").agg(F.max("known").alias("known"), F.max("n").alias("n"), F.min("key").alias("key"))
            .where(100 * F.col("known") >= percent * F.col("n")).select("set_id", "key"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], shingle)
            halves = [(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets]
            yield pa.RecordBatch.from_pydict({"set_id": _set_ids(sets), "wanted": batch["set_id"], "halves": halves,
                                              "elements": [s.tobytes() for s in sets]})

    # Where few texts are left to compare, the others are not shuffled.
    (rows.join(broadcast_bounded(able), "key").mapInArrow(sets_of, "set_id long, wanted long, halves array<int>, elements binary")
     .where("set_id = wanted").drop("wanted").dropDuplicates(["set_id"]).write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    # Two similar sets share one of their rarest shingles, here known by half of their hash.
    shingles = sets.select("set_id", (F.size("halves").cast("long") * (100 - percent)).alias("others"), F.explode("halves").alias("half"))
    common = shingles.groupBy("half").agg(F.count("*").alias("sets"))
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("sets", "half"))
    (shingles.join(common, "half").withColumn("rank", rank).where("100 * (rank - 1) <= others").select("set_id", "half")
     .write.parquet(f"{folder}/rarest"))
    first = spark.read.parquet(f"{folder}/rarest")
    least = first.groupBy("half").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(first.join(least, "half").select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    clusters = clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    candidates = sets.select("set_id", "elements").join(broadcast_bounded(clusters), "set_id")
    links = connecting_links(candidates, partial(_trie_links, percent=percent), f"{folder}/links")
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    # A text without words gets a component of its own.
    return (documents.join(linked, "set_id", "left")
            .select("key", "doc_id", "n", F.coalesce("component", "set_id").alias("component")))


def _trie_links(block: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links between the two sides of a block (see ``clusters``), by a prefix tree over both."""
    ids, first, place = np.unique(block["set_id"].to_numpy(), return_index=True, return_inverse=True)
    compared = np.zeros(len(ids), bool)
    compared[place[~block["other"].to_numpy()]] = True
    one = block.take(pa.array(first))
    sets = [np.frombuffer(e, np.uint64) for e in one["elements"].to_pylist()]
    return [(ids[i], ids[j]) for i, j in SetTrie(sets).links(percent, compared, one["component"].to_numpy())]


def _small(run):
    """Hand on batches of fewer rows than IN_SEVERAL."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(b.slice(at, IN_SEVERAL - 1) for b in batches for at in range(0, b.num_rows, IN_SEVERAL - 1))
    return split


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row of each component, one with the smallest id, and all rows without words."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    kept = (_components(docs, shingle, percent).where("n > 0").groupBy("component").agg(F.min(order).alias("least"))
            .select(F.col("least.key").alias("row_key")))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Rows equal in id and text have one key, and one of them stays.
    once = (docs.where(has_words).withColumn("row_key", row_key()).join(kept, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(docs.columns))
    return once.union(docs.where(~has_words))
