"""Matching incidents to catalog lines by exact code.

An incident matches every loaded catalog line whose ``code`` equals its
``ucr_ncic_code`` as exact strings: no trimming, case and leading zeros count,
null never matches, and a code on two lines matches twice.

The catalog does not grow with the incident data, so it is broadcast when
its loaded line count is proven within a bound; the incident side is then
never shuffled for the join, and a hot code (one code may be a third of all
incidents) costs nothing extra. Counting reports aggregate incidents per
code before they meet the catalog, so the join sees one row per code and
group instead of one per incident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.broadcast import (
    DEFAULT_MAX_BROADCAST_ROWS,
    WIDE_MAX_BROADCAST_ROWS,
    broadcast_bounded,
)
from blotter.sources.feed import INCIDENT_FIELDS


def category_lookup(codes: DataFrame) -> DataFrame:
    """``(code, category, lines)``: catalog lines per code and category."""
    return codes.groupBy("code", "category").agg(F.count(F.lit(1)).alias("lines"))


def _bounded(side: DataFrame, codes: DataFrame, max_rows: int) -> DataFrame:
    # Every side built from the catalog has at most one row per loaded line.
    return broadcast_bounded(side, max_rows, bound_by=codes.select("code"))


def match_counts(facts: DataFrame, codes: DataFrame, by: Sequence[str],
                 code_col: str = "ucr_ncic_code",
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(*by, category, n)``: matched incident and catalog-line pairs per group.

    Incidents are counted per ``(*by, code)`` first (partial aggregation
    collapses hot codes before any shuffle); each count is multiplied by the
    number of catalog lines with that code and category.
    """
    lookup = _bounded(category_lookup(codes), codes, max_broadcast_rows)
    return match_counts_with(facts, lookup, by, code_col)


def match_counts_with(facts: DataFrame, lookup: DataFrame, by: Sequence[str],
                      code_col: str = "ucr_ncic_code") -> DataFrame:
    """``match_counts`` against a ready ``(code, category, lines)`` lookup,
    such as one kept cached across several runs."""
    hits = facts.groupBy(*by, F.col(code_col).alias("_code")).agg(
        F.count(F.lit(1)).alias("_hits"))
    return match_hits(hits, lookup, by)


def match_hits(hits: DataFrame, lookup: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same from incidents already counted: ``(*by, _code, _hits)``."""
    joined = hits.join(lookup, hits["_code"] == lookup["code"], "inner")
    return joined.groupBy(*by, "category").agg(
        F.sum(F.col("_hits") * F.col("lines")).cast("bigint").alias("n"))


def match_lines(facts: DataFrame, lookup: DataFrame, by: Sequence[str],
                code_col: str = "ucr_ncic_code") -> DataFrame:
    """The result of ``match_counts_with`` without counting per code first.

    For facts with nearly as many codes as rows: where the lookup is
    broadcast, only counts per category are shuffled.
    """
    joined = facts.join(lookup, facts[code_col] == lookup["code"], "inner")
    return joined.groupBy(*by, "category").agg(F.sum("lines").alias("n"))


def enrich_incidents(incidents: DataFrame, codes: DataFrame,
                     max_broadcast_rows: int = WIDE_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every loaded incident paired with every catalog line of its code.

    Beyond the broadcast bound this is a sort-merge join on the code, where
    adaptive execution splits the partition of a hot code across tasks.
    """
    catalog = _bounded(
        codes.select(F.col("line_no").alias("code_line_no"), "code", "code2",
                     "category", "subcategory", "level"),
        codes, max_broadcast_rows)
    joined = incidents.join(catalog, incidents["ucr_ncic_code"] == catalog["code"], "inner")
    return joined.select("file_name", "line_no", "landed_at", *INCIDENT_FIELDS,
                         "code_line_no", "code2", "category", "subcategory", "level")


def lookup_categories(incidents: DataFrame, codes: DataFrame,
                      max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(code, district, category)``: one row per incident and matching line."""
    lookup = _bounded(codes.select("code", "category"), codes, max_broadcast_rows)
    joined = incidents.join(lookup, incidents["ucr_ncic_code"] == lookup["code"], "inner")
    return joined.select(lookup["code"], "district", "category")


def _code_keys(codes: DataFrame, max_rows: int) -> DataFrame:
    """``(key, exact, zero)``: a catalog code marks itself as exact, and a code
    starting with '0' marks the code without that zero."""
    exact = codes.select(F.col("code").alias("key"), F.lit(True).alias("exact"),
                         F.lit(False).alias("zero"))
    zero = (codes.where(F.col("code").startswith("0"))
            .select(F.expr("substring(code, 2)").alias("key"), F.lit(False).alias("exact"),
                    F.lit(True).alias("zero")))
    keys = (exact.unionByName(zero).groupBy("key")
            .agg(F.max("exact").alias("exact"), F.max("zero").alias("zero")))
    return broadcast_bounded(keys, max_rows,
                             bound_by=codes.select("code").unionByName(codes.select("code")))


def _unmatched(facts: DataFrame, codes: DataFrame, max_rows: int) -> DataFrame:
    keys = _code_keys(codes, max_rows)
    joined = facts.join(keys, facts["ucr_ncic_code"] == keys["key"], "left")
    return (joined.where(F.col("exact").isNull() | ~F.col("exact"))
            .withColumn("zero_fix", F.coalesce(F.col("zero"), F.lit(False))))


def unmatched_incidents(incidents: DataFrame, codes: DataFrame,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Incidents whose code is on no catalog line, with ``zero_fix``.

    ``zero_fix`` is true when '0' followed by the code is a catalog code. One
    keyed table answers both questions in a single join.
    """
    return _unmatched(incidents, codes, max_broadcast_rows).select(
        "file_name", "line_no", "landed_at", "district", "ucr_ncic_code", "zero_fix")


def unmatched_code_counts(incidents: DataFrame, codes: DataFrame,
                          max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(ucr_ncic_code, n, zero_fix)``: incidents per code missing from the
    catalog, the gaps a catalog update would close. Incidents are counted per
    code before the catalog check, so the join sees one row per code."""
    per_code = incidents.groupBy("ucr_ncic_code").agg(F.count(F.lit(1)).alias("n"))
    return _unmatched(per_code, codes, max_broadcast_rows).select(
        "ucr_ncic_code", "n", "zero_fix")


def code_prefix_incident_counts(incidents: DataFrame, codes: DataFrame,
                                prefix_length: int = 2,
                                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(prefix, n, n_codes)``: matched pairs and distinct matched codes per prefix."""
    hits = incidents.groupBy(F.col("ucr_ncic_code").alias("code")).agg(
        F.count(F.lit(1)).alias("_hits"))
    lines = codes.groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    lines = _bounded(lines, codes, max_broadcast_rows)
    joined = (hits.join(lines, "code", "inner")
              .where(F.length("code") >= prefix_length)
              .withColumn("prefix", F.substring("code", 1, prefix_length)))
    return joined.groupBy("prefix").agg(
        F.sum(F.col("_hits") * F.col("lines")).cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_codes"))
