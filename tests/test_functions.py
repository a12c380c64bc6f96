"""Column functions: batch numbers with unequal weights, times, numbers, feed days."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from blotter.functions import (
    field_count,
    hashed_batch,
    weight_thresholds,
)


def test_unequal_weights_follow_cumulative_shares(spark):
    weights = [0.5, 0.3, 0.2]
    t = weight_thresholds(weights)
    assert t == [1 << 31, -(-(8 * (1 << 32)) // 10)]
    lines = [f"line {i}" for i in range(400)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.batch for r in df.select("line", hashed_batch("line", weights, 7).alias("batch")).collect()}
    for x in lines:
        h = int(hashlib.md5(f"7:{x}".encode()).hexdigest()[:8], 16)
        assert got[x] == sum(h >= b for b in t)


def test_field_count_counts_after_trailing_delimiters(spark):
    df = spark.createDataFrame([("a,b,,",), (",,",), ("",), ("a",), (",a",), ("a,,b",)], "l string")
    got = [r.n for r in df.select(field_count("l", ",").alias("n")).collect()]
    assert got == [2, 0, 0, 1, 2, 3]
    tabs = spark.createDataFrame([("a\tb\t\t",)], "l string").select(field_count(F.col("l"), "\t"))
    assert tabs.first()[0] == 2
