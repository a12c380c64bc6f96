"""Jobs over the incident archive (``incident_archive``) and the catalog.

The archive is already split into fields; every column but ``source_file``
may be null. A null or padded code matches no catalog line, and a null
district is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import session
from blotter.functions.times import decimal_number, event_month
from blotter.operators import classify, groups, hotspots, matching, reports
from blotter.plans import feed
from blotter.sources import feed as feed_source
from blotter.sources.catalog import load_codes
from blotter.sources.sinks import read_partitioned_lines, write_lines
from blotter.sources.tables import read_table


def archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "incident_archive")


def codes(spark: SparkSession, tables: str) -> DataFrame:
    return load_codes(read_table(spark, tables, "code_lines"))


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Archived incidents per exact code, by summing ones."""
    return groups.sum_by_key(archive(spark, tables), "ucr_ncic_code")


def lookup_categories(spark: SparkSession, tables: str) -> DataFrame:
    return matching.lookup_categories(archive(spark, tables), codes(spark, tables))


def district_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    return matching.match_counts(archive(spark, tables), codes(spark, tables), ["district"])


def district_category_lists(spark: SparkSession, tables: str) -> DataFrame:
    return reports.category_lists(district_category_counts(spark, tables), ["district"])


def write_category_lists_to(spark: SparkSession, lists: DataFrame, out: str) -> DataFrame:
    """Write '(district,categories)' lines into the new folder ``out`` and
    return the lines read back."""
    write_lines(lists.select(reports.list_line().alias("value")), out)
    return read_partitioned_lines(spark, out)


def write_category_counts_to(spark: SparkSession, counts: DataFrame, out: str) -> DataFrame:
    """Write '[district,category,n]' lines into the new folder ``out`` and
    return the lines read back."""
    write_lines(counts.select(reports.count_line().alias("value")), out)
    return read_partitioned_lines(spark, out)


def write_category_lists(spark: SparkSession, tables: str) -> DataFrame:
    return write_category_lists_to(spark, district_category_lists(spark, tables),
                                   session.new_folder(spark, "category-lists"))


def write_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    return write_category_counts_to(spark, district_category_counts(spark, tables),
                                    session.new_folder(spark, "category-counts"))


def district_category_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rollup_counts(district_category_counts(spark, tables))


def category_share_by_district(spark: SparkSession, tables: str) -> DataFrame:
    return reports.category_shares(district_category_counts(spark, tables))


def top_categories_per_district(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return reports.top_categories(district_category_counts(spark, tables), k)


def monthly_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Matched pairs per event month and category, archive and newest feed rows
    together; ``from_archive`` counts the archive's share."""
    old = archive(spark, tables).select(
        event_month("cdatetime").alias("month"), "ucr_ncic_code",
        F.lit(1).alias("archived"))
    new = feed.newest_incidents(spark, tables, ["cdatetime", "ucr_ncic_code"]).select(
        event_month("cdatetime").alias("month"), "ucr_ncic_code",
        F.lit(0).alias("archived"))
    counts = matching.match_counts(old.unionByName(new), codes(spark, tables),
                                   ["month", "archived"])
    # Unreadable times count under a null month, dropped at the end through an
    # aggregate column: a filter on the month itself would be pushed down to
    # the raw lines, where filters re-evaluate every use of the parsed text.
    monthly = counts.groupBy("month", "category").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.when(F.col("archived") == 1, F.col("n")).otherwise(0)).cast("bigint")
        .alias("from_archive"),
        F.max(F.col("month").isNotNull()).alias("_timed"))
    return monthly.where("_timed").drop("_timed")


def repeat_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses with incidents in the archive and in the current feed (each
    file's newest delivery, once per line), counted on each side."""
    current = feed.newest_incidents(spark, tables, ["address"])
    return reports.repeat_addresses(archive(spark, tables), current)


def archive_feed_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Time, address and code triples reported both in the archive and in the
    current feed (each file's newest delivery, once per line), counted on
    each side, to find history the feed sends again."""
    current = feed.newest_incidents(spark, tables, reports.OVERLAP_KEYS)
    return reports.archive_feed_overlap(archive(spark, tables), current)


def location_hotspots(spark: SparkSession, tables: str, k: int = 8) -> DataFrame:
    """k-means hotspots of archive and feed coordinates."""
    old = archive(spark, tables).select(decimal_number("latitude").alias("latitude"),
                                        decimal_number("longitude").alias("longitude"))
    loaded = feed_source.load_incidents(read_table(spark, tables, "incident_lines"))
    new = feed_source.typed_incidents(loaded).select("latitude", "longitude")
    return hotspots.hotspots(old.unionByName(new), k=k)


def category_from_description(spark: SparkSession, tables: str) -> DataFrame:
    """Category predicted from the description of every loaded feed row."""
    catalog = codes(spark, tables)
    model = classify.fit_description_model(
        classify.labelled_descriptions(archive(spark, tables), catalog))
    loaded = feed_source.load_incidents(read_table(spark, tables, "incident_lines"))
    return classify.predict_categories(model, loaded)
