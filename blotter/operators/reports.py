"""Category reports built from matched-pair counts.

Every report starts from ``(*keys, category, n)`` counts (see
``matching.match_counts``), which are small: one row per group and category,
whatever the number of incidents.

A category list is the categories of all matches of a group, duplicates
kept, sorted by code point and joined with ','. It is built from the counts:
each ``(category, n)`` pair becomes ``n`` copies with ``repeat``, so no
per-incident list is ever collected or shuffled. The list text itself still
grows with the number of matches, so the count report is the one to use at
scale: a list whose text would pass the largest string Spark holds stops the
job with a message naming its group, instead of being cut short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The largest byte length of one string value in Spark.
MAX_LIST_BYTES = 2**31 - 16


def _categories_text(pairs: Column) -> Column:
    copies = F.transform(pairs, lambda p: F.repeat(F.concat(p["category"], F.lit(",")),
                                                  p["n"].cast("int")))
    text = F.concat_ws("", copies)
    # Drop the separator after the last item.
    return F.substring(text, F.lit(1), F.length(text) - 1)


def category_lists(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, categories)`` from ``(*by, category, n)`` counts.

    The text's byte length is summed in the same aggregate, one item and
    separator per match, and checked before the list is built.
    """
    pairs = F.sort_array(F.collect_list(F.struct("category", "n")))
    size = F.sum((F.octet_length("category") + 1) * F.col("n")) - 1
    lists = counts.groupBy(*by).agg(pairs.alias("_pairs"), size.alias("_bytes"))
    too_long = F.raise_error(F.concat(
        F.lit("category list too long for one value; use the count report; group "),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in by])))
    text = F.when(F.col("_bytes") <= MAX_LIST_BYTES, _categories_text(F.col("_pairs")))
    return lists.select(*by, text.otherwise(too_long).alias("categories"))


def listed_items(lists: DataFrame, names: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, category, items)``: how often each category occurs in a list's text.

    ``lists`` is ``(*by, categories)`` and ``names`` has the categories of each
    list. Categories may hold commas, so items are told apart by name, the
    longest that fits first; reading a list stops at an item without a name.
    """
    escaped = F.regexp_replace("category", r"([^\p{L}\p{N} ])", r"\\$1")
    longest_first = F.array_sort(F.collect_set(escaped), lambda a, b: F.length(b) - F.length(a))
    known = names.groupBy(*by).agg(F.concat(
        F.lit(r"\G,("), F.array_join(longest_first, "|"), F.lit(r")(?=,|\z)")).alias("pattern"))
    text = F.concat(F.lit(","), "categories")
    items = F.explode(F.regexp_extract_all(text, F.col("pattern"), F.lit(1))).alias("category")
    return (lists.join(known, list(by)).select(*by, items)
            .groupBy(*by, "category").agg(F.count(F.lit(1)).alias("items")))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def list_line(district: str = "district", categories: str = "categories") -> Column:
    """'(' + district + ',' + categories + ')'; a null district reads 'null'."""
    return F.concat(F.lit("("), _text(F.col(district)), F.lit(","),
                    _text(F.col(categories)), F.lit(")"))


def count_line(district: str = "district", category: str = "category",
               n: str = "n") -> Column:
    """'[' + district + ',' + category + ',' + n + ']'; null reads 'null'."""
    return F.concat(F.lit("["), _text(F.col(district)), F.lit(","),
                    _text(F.col(category)), F.lit(","),
                    F.col(n).cast("string"), F.lit("]"))


def rollup_counts(counts: DataFrame) -> DataFrame:
    """``(grouping, district, category, n)`` with district subtotals and a total.

    ``grouping`` tells a subtotal apart from a null district value.
    """
    agg = counts.rollup("district", "category").agg(
        F.sum("n").cast("bigint").alias("n"), F.grouping_id().alias("_gid"))
    label = (F.when(F.col("_gid") == 0, "district_category")
             .when(F.col("_gid") == 1, "district").otherwise("all"))
    return agg.select(label.alias("grouping"), "district", "category", "n")


def category_shares(counts: DataFrame) -> DataFrame:
    """``(district, category, n, district_n, share)`` with ``share = n / district_n``."""
    w = Window.partitionBy("district")
    with_total = counts.withColumn("district_n", F.sum("n").over(w).cast("bigint"))
    return with_total.select("district", "category", "n", "district_n",
                             (F.col("n") / F.col("district_n")).cast("double").alias("share"))


def top_categories(counts: DataFrame, k: int = 3) -> DataFrame:
    """``(district, rank, category, n)``: the ``k`` largest categories per district;
    ties go to the smaller category."""
    w = Window.partitionBy("district").orderBy(F.col("n").desc(), F.col("category").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("district", "rank", "category", "n")


def counts_on_both_sides(archived: DataFrame, current: DataFrame,
                         keys: list[str]) -> DataFrame:
    """``(*keys, archive_n, feed_n)`` for every key present in both inputs.

    Each side is counted per key with a partial-then-final aggregate before
    the join, so the join sees one row per key and side: a key holding a
    large share of all rows costs one row, never a pair per incident, and
    the join reuses the aggregates' hash partitioning on the key.
    """
    def per_key(incidents: DataFrame, name: str) -> DataFrame:
        return incidents.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return per_key(archived, "archive_n").join(per_key(current, "feed_n"), keys)


def repeat_addresses(archived: DataFrame, current: DataFrame) -> DataFrame:
    """``(address, archive_n, feed_n)`` for every non-blank address with
    incidents both in ``archived`` and in ``current``; addresses match
    exactly."""
    def named(incidents: DataFrame) -> DataFrame:
        return incidents.where(F.trim("address") != "")
    return counts_on_both_sides(named(archived), named(current), ["address"])


OVERLAP_KEYS = ["cdatetime", "address", "ucr_ncic_code"]


def archive_feed_overlap(archived: DataFrame, current: DataFrame) -> DataFrame:
    """``(cdatetime, address, ucr_ncic_code, archive_n, feed_n)`` for every
    time, address and code reported both in ``archived`` and in ``current``:
    incidents the feed sends again after they reached the archive.

    The three fields match exactly as written; a row with any of them null
    matches nothing.
    """
    return counts_on_both_sides(archived, current, OVERLAP_KEYS)
