"""Batch numbers, random splits, range layout and the cached lookup."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from blotter.functions.hashing import weight_thresholds
from blotter.operators import batches
from blotter.plans import feed


def python_batch(line: str, n: int = 5, seed: int = 42) -> int:
    h = int(hashlib.md5(f"{seed}:{line}".encode("utf-8")).hexdigest()[:8], 16)
    return h * n // (1 << 32)


def test_hashed_batch_matches_md5_formula(spark):
    # Made-up lines, including non-ASCII letters and an empty line.
    lines = ["", "a", "1/1/26 0:03,8420 CEDAR WAY,2", "3192 LOS ÁLAMOS RD", "ÑÍ,,", "x" * 300]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.batch for r in batches.split_batches(df).collect()}
    assert got == {x: python_batch(x) for x in lines}


def test_equal_weight_thresholds_reduce_to_floor():
    t = weight_thresholds([0.2] * 5)
    for h in [0, 858993459, 858993460, 1717986918, 1717986919, (1 << 32) - 1]:
        assert sum(h >= x for x in t) == h * 5 // (1 << 32)


def test_batches_do_not_depend_on_partitioning(spark, data_dir):
    lines = feed.incident_lines(spark, str(data_dir / "sf0.001"))
    a = batches.split_batches(lines).groupBy("batch").count()
    b = batches.split_batches(lines.repartition(7)).groupBy("batch").count()
    assert sorted(a.collect()) == sorted(b.collect())


def test_random_split_covers_every_row_once_and_is_balanced(spark, data_dir):
    lines = feed.incident_lines(spark, str(data_dir / "sf0.01"))
    split = batches.random_split_batches(lines).persist()
    n = lines.count()
    sizes = dict(split.groupBy("batch").count().collect())
    assert sum(sizes.values()) == n and set(sizes) <= {0, 1, 2, 3, 4}
    for size in sizes.values():
        assert abs(size - n / 5) <= 5 * math.sqrt(n)
    back = split.drop("batch").exceptAll(lines).count() + lines.exceptAll(split.drop("batch")).count()
    assert back == 0
    split.unpersist()


def test_range_partition_keeps_each_district_in_one_range(spark, data_dir):
    laid_out = feed.range_partition(spark, str(data_dir / "sf0.01"))
    assert laid_out.rdd.getNumPartitions() == 6
    tagged = laid_out.withColumn("part", F.spark_partition_id())
    spans = tagged.groupBy("district").agg(F.countDistinct("part").alias("parts"),
                                           F.min("part").alias("part"))
    assert spans.where("parts > 1").count() == 0
    ordered = [r.part for r in spans.orderBy(F.col("district").asc_nulls_first()).collect()]
    assert ordered == sorted(ordered)
    assert laid_out.count() == feed.incidents(spark, str(data_dir / "sf0.01")).count()


def test_cached_releases_after_block(spark):
    df = spark.range(10)
    with batches.cached(df) as kept:
        assert kept.is_cached
        assert kept.count() == 10
    assert not df.is_cached
