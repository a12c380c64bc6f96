"""Code-prefix groups of the catalog and keyed counts.

A catalog line's code is its text before the first tab (the whole line when
there is none); its group is the code's first two characters. Lines of
length 0 are skipped. A code shorter than the prefix is malformed and set
aside. Group sizes count lines, not distinct codes.

Sizes are computed with partial and final aggregation; top-k uses
``orderBy().limit()``, which plans as a per-partition top-k with no global
sort. Only the group table, one row per distinct prefix, is ever ordered as
a whole, and that table is bounded by the number of two-character prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.fields import code_prefix, first_field
from blotter.sources.catalog import TAB, drop_empty_lines


def _codes(code_lines: DataFrame, prefix_length: int) -> DataFrame:
    codes = drop_empty_lines(code_lines).select(
        "line_no", "line", first_field("line", TAB).alias("code"))
    return codes.withColumn("prefix", code_prefix("code", prefix_length))


def code_prefixes(code_lines: DataFrame, prefix_length: int = 2) -> DataFrame:
    """``(line_no, code, prefix)`` for every non-empty line with a long enough code."""
    return (_codes(code_lines, prefix_length).where(F.col("prefix").isNotNull())
            .select("line_no", "code", "prefix"))


def short_code_lines(code_lines: DataFrame, prefix_length: int = 2) -> DataFrame:
    """Non-empty lines set aside because their code is too short for a prefix."""
    return (_codes(code_lines, prefix_length).where(F.col("prefix").isNull())
            .select("line_no", "line", "code"))


def prefix_sizes(prefixed: DataFrame) -> DataFrame:
    """``(prefix, n)``: lines per prefix."""
    return prefixed.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))


def prefix_members(prefixed: DataFrame) -> DataFrame:
    """``(prefix, members)``: every code of the prefix, one per line, sorted.

    Codes are counted per ``(prefix, code)`` first, so only one row per
    distinct code crosses the second shuffle; repeats are restored with
    ``array_repeat`` in sorted order.
    """
    per_code = prefixed.groupBy("prefix", "code").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.sort_array(F.collect_list(F.struct("code", "n")))
    return per_code.groupBy("prefix").agg(
        F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["code"], p["n"].cast("int"))))
        .alias("members"))


def distinct_prefixes(prefixed: DataFrame) -> DataFrame:
    """``(prefix, n)`` with ``n = 1`` on every distinct prefix."""
    return prefixed.select("prefix").distinct().withColumn("n", F.lit(1).cast("bigint"))


def _order(descending: bool, value: str = "n", key: str = "prefix"):
    return [F.col(value).desc() if descending else F.col(value).asc(), F.col(key).asc()]


def sort_groups(sizes: DataFrame) -> DataFrame:
    """Every group twice: ``direction`` 'desc' and 'asc' with gap-free ``position``.

    Ties in ``n`` go to the smaller prefix in both directions.
    """
    def ordered(direction: str, descending: bool) -> DataFrame:
        w = Window.orderBy(*_order(descending))
        return sizes.select(F.lit(direction).alias("direction"),
                            F.row_number().over(w).cast("bigint").alias("position"),
                            "prefix", "n")
    return ordered("desc", True).unionByName(ordered("asc", False))


def ranked_top(counts: DataFrame, k: int, descending: bool, key: str,
               value: str = "n") -> DataFrame:
    """``(rank, key, value)`` of the ``k`` rows with the largest (or smallest)
    value; ties go to the smaller key. The window sees only the ``k`` rows."""
    top = counts.orderBy(*_order(descending, value, key)).limit(k)
    w = Window.orderBy(*_order(descending, value, key))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), key, value)


def top_groups(sizes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest prefix groups, rank 1 the largest."""
    return ranked_top(sizes, k, True, "prefix")


def bottom_groups(sizes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` smallest prefix groups, rank 1 the smallest."""
    return ranked_top(sizes, k, False, "prefix")


def prefix_extremes(sizes: DataFrame, k: int = 3) -> DataFrame:
    """``(side, rank, prefix, n)``: top and bottom ``k`` groups; sides may overlap."""
    top = top_groups(sizes, k).select(F.lit("top").alias("side"), "*")
    bottom = bottom_groups(sizes, k).select(F.lit("bottom").alias("side"), "*")
    return top.unionByName(bottom)


def sum_by_key(df: DataFrame, key: str) -> DataFrame:
    """``(key, n)``: one per row summed per exact key; null keys form one group."""
    return df.groupBy(key).agg(F.sum(F.lit(1)).cast("bigint").alias("n"))
