"""Estimates over the feed that stay cheap at any size.

Distinct codes per district use HyperLogLog++ (``approx_count_distinct``):
each task keeps a fixed-size register array per district, so memory does not
grow with the number of codes. Heavy codes are found from per-code counts
that partial aggregation combines inside each task before the shuffle, so a
code holding a third of all rows adds one row per task, not one per incident.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_root


def approx_distinct_by(df: DataFrame, key: str, value: str,
                       relative_error: float = 0.02) -> DataFrame:
    """``(key, n_rows, n_codes)``: exact rows and estimated distinct values per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(value, relative_error).cast("bigint").alias("n_codes"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """``(key, n_est)`` for every value holding at least ``share`` of the rows.

    The counts per value are exact, so the report holds exactly the values at
    or above the threshold. The per-value counts are checkpointed to the
    shared folder; their total is one number read back from them, and the
    threshold is compared in whole numbers (``n * den >= total * num``).
    """
    shared_root(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_est")).checkpoint(eager=True)
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    exact = Fraction(str(share))
    return counts.where(F.col("n_est") * F.lit(exact.denominator)
                        >= F.lit(total * exact.numerator)).select(key, "n_est")
