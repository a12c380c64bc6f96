"""Links between the similar sets of each cluster of candidates.

A few sets of a cluster are compared with all others first, which connects most
groups of copies; after that only sets outside the largest group are compared
with the rest. Clusters are dealt out in blocks of bounded size, so neither a
large cluster nor very long texts have to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.words import runs
from blotter.operators.broadcast import broadcast_bounded

#: Sets of each cluster that are compared with all others first.
FIRST_COMPARED = 16
#: Sets and elements on either side of a block.
BLOCK_SETS = 1_000
BLOCK_ELEMENTS = 1_000_000

#: From a block to pairs of ``set_id``, as many as connect its similar sets. Rows with
#: ``other`` false are compared with those where it is true; a set may be on both sides.
#: Sets with equal ``component`` are connected already.
Compare = Callable[[pa.Table], list[tuple[int, int]]]


def connecting_links(candidates: DataFrame, compare: Compare, path: str) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all similar sets of each cluster, written to ``path``.

    ``candidates`` has ``cluster``, ``set_id``, the set as 64-bit ``elements`` and
    whatever else ``compare`` reads.
    """
    spark = candidates.sparkSession
    size = candidates.groupBy("cluster").agg(F.count("*").alias("size"))
    first = candidates.join(size, "cluster").select(
        *candidates.columns, F.col("set_id").alias("component"),
        (F.pmod(F.xxhash64("set_id"), "size") < FIRST_COMPARED).alias("compared"))
    _links(first, compare).write.parquet(f"{path}/round=1")
    connected = connected_components(spark.read.parquet(path)).withColumnRenamed("node", "set_id")
    known = candidates.join(connected, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    groups = known.groupBy("cluster", "component").agg(F.count("*").alias("sets"))
    largest = groups.groupBy("cluster").agg(
        F.max(F.struct("sets", "component")).alias("top"), F.sum("sets").alias("size"))
    # In small clusters everything has been compared.
    rest = (known.join(largest.where((F.col("size") > FIRST_COMPARED) & (F.col("top.sets") < F.col("size"))), "cluster")
            .select(*known.columns, (F.col("component") != F.col("top.component")).alias("compared")))
    _links(rest, compare).write.parquet(f"{path}/round=2")
    return spark.read.parquet(path).select("a", "b")


def _links(sets: DataFrame, compare: Compare) -> DataFrame:
    """Hold sets marked ``compared`` against all others of their cluster.

    Both sides are split into blocks, and each pair of blocks is a group of its own.
    """
    def blocks(count: Column, elements: Column) -> Column:
        return F.ceil(F.greatest(count / BLOCK_SETS, elements / BLOCK_ELEMENTS, F.lit(1))).cast("int")

    n = F.octet_length("elements") / 8
    parts = sets.groupBy("cluster").agg(
        blocks(F.count_if("compared"), F.sum(F.when(F.col("compared"), n))).alias("compared_parts"),
        blocks(F.count("*"), F.sum(n)).alias("other_parts")).where("compared_parts is not null")

    def spread(side: str) -> Column:
        return F.pmod(F.xxhash64("set_id", F.lit(side)), F.col(f"{side}_parts")).cast("int")

    def every(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{side}_parts") - 1))

    placed = sets.join(broadcast_bounded(parts), "cluster")
    columns = [c for c in sets.columns if c not in ("cluster", "compared")]
    left = (placed.where("compared").select("cluster", spread("compared").alias("i"), every("other").alias("j"), *columns)
            .withColumn("other", F.lit(False)))
    right = (placed.select("cluster", every("compared").alias("i"), spread("other").alias("j"), *columns)
             .withColumn("other", F.lit(True)))
    grouped = left.unionByName(right).select(F.xxhash64("cluster", "i", "j").alias("block"), "other", *columns)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            found = np.array(compare(block), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return grouped.repartition("block").sortWithinPartitions("block").mapInArrow(pairs, "a long, b long")
