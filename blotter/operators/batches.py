"""Splitting the feed into batches, laying rows out, and reusing a lookup.

``split_batches`` gives every row a batch number from the md5 of its text, so
the split is identical on every run, retry and partitioning. Batches are a
column, not separate DataFrames: the per-batch reports become one scan, one
join and one aggregation with ``batch`` in the group key, instead of one job
per batch that rescans the input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.hashing import hashed_batch, random_batch


def split_batches(df: DataFrame, line: str = "line",
                  weights: Sequence[float] = (0.2,) * 5, seed: int = 42) -> DataFrame:
    """``df`` plus ``batch`` from the md5 of ``'<seed>:' || line``."""
    return df.withColumn("batch", hashed_batch(line, weights, seed))


def random_split_batches(df: DataFrame, weights: Sequence[float] = (0.2,) * 5,
                         seed: int | None = None) -> DataFrame:
    """``df`` plus a random ``batch`` drawn by weight in one pass.

    Unlike ``DataFrame.randomSplit``, which scans the input once per part,
    this draws the part of every row in a single scan. The seed (drawn when
    not given) is fixed in the plan, so a retried task draws the same numbers
    for the same input partition.
    """
    return df.withColumn("batch", random_batch(weights, seed))


def batch_sizes(batched: DataFrame) -> DataFrame:
    """``(batch, n)``: rows per batch that has rows."""
    return batched.groupBy("batch").agg(F.count(F.lit(1)).alias("n"))


def range_partition(df: DataFrame, column: str = "district", partitions: int = 6) -> DataFrame:
    """Rows unchanged, laid out in ``partitions`` contiguous ranges of ``column``.

    Range bounds come from sampling; equal values always share a partition.
    Each range holds a whole district, so on large inputs a stored layout is
    better written with ``partitionBy`` on the district, where a district's
    rows may span many files.
    """
    return df.repartitionByRange(partitions, F.col(column).asc_nulls_first())


@contextmanager
def cached(df: DataFrame,
           level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the body of the ``with`` block, then release it.

    Blocks lost with an executor are recomputed from the plan.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
