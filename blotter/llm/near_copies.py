"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

Sets that agree in a whole band of registers become candidates and form
clusters, whose sets are then compared (see ``clusters``). A comparison looks at
the estimated similarity before it counts common shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.clusters import connecting_links
from blotter.llm.components import components_in_few_stages
from blotter.llm.hyperminhash import bands, signatures, similarity
from blotter.llm.repeated_text import row_key
from blotter.llm.similar_documents import shingle_sets
from blotter.llm.words import sequence_hashes, slices
from blotter.session import new_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Estimates of sets at the threshold stay within this distance of it.
ESTIMATE_MARGIN = 0.3


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more; a component is what links connect, named by its
    smallest id, and that document is kept. Texts without words are linked with
    nothing and kept. Rows without an id belong to components, too; one without
    any id has the id null and keeps all its rows.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "near-copies")
    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], shingle)
            filled = [s for s in sets if len(s)]
            registers = iter(bands(signatures(filled)).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "doc_id": batch["doc_id"], "set_id": _set_ids(sets), "n": [len(s) for s in sets],
                "registers": [next(registers) if len(s) else None for s in sets]},
                pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("set_id", pa.int64()), ("n", pa.int64()),
                           ("registers", pa.list_(pa.int64()))]))

    (rows.mapInArrow(sign, "key long, doc_id long, set_id long, n long, registers array<long>")
     .write.parquet(f"{folder}/documents"))
    documents = spark.read.parquet(f"{folder}/documents")
    # Equal sets are one candidate, however many documents have them.
    distinct = documents.where("n > 0").select("set_id", "key", "registers").dropDuplicates(["set_id"])
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    in_band = (distinct.select("set_id", F.posexplode("registers").alias("band", "value"))
               .select("set_id", F.xxhash64("band", "value").alias("bucket")))
    least = in_band.groupBy("bucket").agg(F.min("set_id").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    clusters = (components_in_few_stages(in_band.join(least, "bucket").select(F.col("set_id").alias("a"), "b"))
                .select(F.col("node").alias("set_id"), F.col("component").alias("cluster")))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], shingle)
            same = pa.array(_set_ids(sets) == batch["set_id"].to_numpy())  # else another text with this key
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"], batch["cluster"], batch["registers"], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "cluster", "registers", "elements"]).filter(same)

    (rows.join(distinct.join(clusters, "set_id"), "key")
     .select("text", "set_id", "cluster", "registers")
     .mapInArrow(elements, "set_id long, cluster long, registers array<long>, elements binary")
     .dropDuplicates(["set_id"]).write.parquet(f"{folder}/candidates"))
    candidates = spark.read.parquet(f"{folder}/candidates")

    links = connecting_links(candidates, partial(_connecting_pairs, percent=percent), f"{folder}/links")
    linked = components_in_few_stages(links).withColumnRenamed("node", "set_id")
    named = documents.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return (named.join(smallest, "component", "left").select("doc_id", F.col("n").alias("n_shingles"),
                                                            component_id.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    ends = np.cumsum([len(s) for s in sets])
    return sequence_hashes(np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, ends[:-1]), ends).view(np.int64)


def _connecting_pairs(block: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Similar pairs of a compared set and another, as many as connect what they can."""
    block = block.combine_chunks()
    ids, other = block["set_id"].to_numpy(), block["other"].to_numpy()
    registers = pc.list_flatten(block["registers"]).to_numpy().view(np.uint16).reshape(len(ids), -1)
    sets = [np.frombuffer(e, np.uint64) for e in block["elements"].to_pylist()]
    n = np.array([len(s) for s in sets])
    start = np.cumsum(n) - n
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(flat.max() + 1, np.int64)
    component, found = np.unique(block["component"].to_numpy(), return_inverse=True)[1], []
    for i in np.flatnonzero(~other).tolist():
        near = np.flatnonzero(other & (component != component[i]))
        near = near[similarity(registers[i], registers[near], n[i], n[near]) >= percent / 100 - ESTIMATE_MARGIN]
        if not len(near):
            continue
        own = flat[start[i]:start[i] + n[i]]
        present[own] = 1
        ends = np.cumsum(n[near])
        common = np.add.reduceat(present[flat[np.repeat(start[near] - ends + n[near], n[near]) + np.arange(ends[-1])]],
                                 ends - n[near])
        present[own] = 0
        near = near[100 * common >= percent * (n[i] + n[near] - common)]
        joined, one_of_each = np.unique(component[near], return_index=True)
        found += [(ids[i], ids[j]) for j in near[one_of_each]]
        # A set that is on both sides of the block has its component on both.
        component[np.isin(component, joined)] = component[i]
    return found
