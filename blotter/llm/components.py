"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import new_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, from columns ``a`` and ``b``.

    Nodes of self-edges are included. In each round every node points its larger
    neighbours, then its smaller ones, to the smallest node it sees, until
    nothing moves. Rounds are written to shared storage, so a lost executor
    costs one round at most.
    """
    spark, folder = edges.sparkSession, new_folder(edges.sparkSession, "components")
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, nth = None, 0
    while True:
        down.write.parquet(f"{folder}/round-{nth}")
        links = spark.read.parquet(f"{folder}/round-{nth}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if now == state:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                links.where("a != b").join(links.select(F.col("a").alias("b")).distinct(), "b", "left_anti")
                .select("b", "b").distinct())
        state, nth = now, nth + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        down = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", "least")).distinct())


def components_in_few_stages(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, from columns ``a`` and ``b``.

    The same as ``connected_components`` in about half as many stages, which is faster
    for few links in many partitions, but shuffle files may stay on disk for longer.
    A round takes two shuffles and never adds links. Executors keep
    the last round on disk; only the result is written to shared storage.
    """
    spark, path = edges.sparkSession, new_folder(edges.sparkSession, "components")
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # A node without smaller neighbours is kept by a link to itself.
    links, last, moved = _each(down, ("a", "b"), ("b", "b")), None, True
    try:
        while moved:
            links = _round(links).persist(StorageLevel.DISK_ONLY)
            moved = links.agg(F.max("moved")).first()[0]
            if last:
                last.unpersist()
            last = links
        links.select(F.col("a").alias("node"), F.col("b").alias("component")).write.parquet(path)
    finally:
        links.unpersist()
    return spark.read.parquet(path)


def _round(links: DataFrame) -> DataFrame:
    """Links from each node ``a`` down to ``b``. If none has ``moved``, every node has one, to its component."""
    seen = Window.partitionBy("a").orderBy("b")
    larger = (_each(links, ("a", "b"), ("b", "a"))
              .select("a", "b", F.least("a", F.first("b").over(seen)).alias("least"), F.lag("b").over(seen).alias("before"))
              .where("b >= a and (before is null or b != before)")
              .selectExpr("b as a", "least as b", "b > a and least < a as moved"))
    # Of equal links the first has moved if any has.
    seen = Window.partitionBy("a").orderBy("b", F.desc("moved"))
    return (larger.select("a", "b", "moved", F.first("b").over(seen).alias("least"), F.lag("b").over(seen).alias("before"))
            .where("before is null or b != before")
            .selectExpr("if(before is null, a, b) as a", "least as b", "moved or before is not null as moved"))


def _each(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """For every link one row with each of the given pairs of columns as ``a`` and ``b``."""
    return links.select(F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs))))
