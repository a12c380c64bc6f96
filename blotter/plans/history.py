"""Jobs over archive and feed together, and jobs that look along the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import session
from blotter.functions.times import decimal_number, event_time, feed_day
from blotter.operators import history, near_repeats, trends
from blotter.operators.broadcast import broadcast_bounded
from blotter.plans import archive, feed
from blotter.sources.feed import INCIDENT_FIELDS, latest_deliveries
from blotter.sources.sinks import write_table

DISTRICTS = ["1", "2", "3", "4", "5", "6"]


def daily_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a district had far more incidents of a category than in the four weeks before."""
    first = feed.incident_lines(spark, tables).agg(F.min(feed_day("file_name"))).first()[0]
    return trends.spikes(feed.daily_category_counts(spark, tables).where("feed_day is not null"), first)


def district_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast and true incident counts of each district for the latest seven feed days."""
    last = feed.incident_lines(spark, tables).agg(F.max(feed_day("file_name"))).first()[0]
    rows = feed.newest_incidents(spark, tables, ["district"])
    counts = (rows.groupBy(feed_day("file_name").alias("feed_day"), F.trim("district").alias("district"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("district").isin(DISTRICTS)))
    return trends.forecast(counts, last, DISTRICTS)


def near_repeat_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often an incident follows another of its category within a week and 100 metres."""
    columns = ["cdatetime", "ucr_ncic_code", "latitude", "longitude"]
    rows = archive.archive(spark, tables).select(*columns).unionByName(
        feed.newest_incidents(spark, tables, columns).select(*columns))
    codes = feed.codes(spark, tables).select("code", "category")
    categories = broadcast_bounded(codes.distinct(), bound_by=codes)
    located = rows.join(categories, F.col("ucr_ncic_code") == F.col("code")).select(
        "category", event_time("cdatetime").alias("event_time"), decimal_number("latitude").alias("latitude"),
        decimal_number("longitude").alias("longitude"))
    return near_repeats.near_repeat_rates(located)


def clean_history_to(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Write the clean history to ``<out>/history`` and what it cannot use, with
    the reason, to ``<out>/quarantine``; return the history read back."""
    old = archive.archive(spark, tables).select(
        F.col("source_file").alias("source"), *INCIDENT_FIELDS, F.lit(None).cast("string").alias("reason"))
    new = history.feed_records(latest_deliveries(feed.incident_lines(spark, tables)))
    write_table(history.typed_records(old.unionByName(new), feed.codes(spark, tables)), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    write_table(history.merged_reports(records), f"{out}/history")
    write_table(records.where("reason is not null"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/history")


def clean_incident_history(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row for each distinct incident of archive and feed."""
    return clean_history_to(spark, tables, session.new_folder(spark, "history"))
