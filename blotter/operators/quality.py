"""Data-quality figures for the catalog and the feed deliveries.

A delivery is the set of feed rows sharing ``file_name`` and ``landed_at``.
All figures come from partial-then-final aggregates keyed by delivery or
code, so no file or code is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import event_date, feed_day
from blotter.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_bounded
from blotter.sources.feed import INCIDENT_FIELDS, incident_code, parse_incident_lines


def duplicate_codes(codes: DataFrame) -> DataFrame:
    """``(code, n_lines, n_categories, categories)`` for codes on two or more
    loaded lines; categories are the distinct ones, sorted, joined with '|'."""
    per_category = codes.groupBy("code", "category").agg(F.count(F.lit(1)).alias("lines"))
    per_code = per_category.groupBy("code").agg(
        F.sum("lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_categories"),
        F.array_join(F.sort_array(F.collect_list("category")), "|").alias("categories"))
    return per_code.where(F.col("n_lines") >= 2)


def delivery_quality(incident_lines: DataFrame, codes: DataFrame,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(file_name, landed_at, n_rows, n_malformed, n_unmatched, malformed_share)``.

    Rows are first counted per delivery, load outcome and code, so the
    catalog check sees one row per delivery and code.
    """
    parsed = parse_incident_lines(incident_lines)
    loaded = F.col("n_fields") >= len(INCIDENT_FIELDS)
    per_code = parsed.groupBy(
        "file_name", "landed_at", loaded.alias("loaded"),
        F.when(loaded, incident_code()).alias("code"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    known = broadcast_bounded(codes.select("code").distinct()
                              .withColumn("known", F.lit(True)),
                              max_broadcast_rows, bound_by=codes.select("code"))
    flagged = per_code.join(known, "code", "left")
    return flagged.groupBy("file_name", "landed_at").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum(F.when(~F.col("loaded"), F.col("rows")).otherwise(0)).cast("bigint")
        .alias("n_malformed"),
        F.sum(F.when(F.col("loaded") & F.col("known").isNull(), F.col("rows")).otherwise(0))
        .cast("bigint").alias("n_unmatched"),
    ).withColumn("malformed_share", (F.col("n_malformed") / F.col("n_rows")).cast("double"))


def delivery_lags(incident_lines: DataFrame) -> DataFrame:
    """``(file_name, landed_at, feed_day, n_rows, lag_hours, redelivery)``.

    ``lag_hours`` are whole hours from the feed day's midnight UTC to the
    landing, rounded down. A delivery is a redelivery when its file landed
    earlier too. The window runs over the delivery table, one row per delivery.
    """
    deliveries = incident_lines.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"))
    day = feed_day("file_name")
    lag_seconds = F.unix_seconds("landed_at") - F.unix_date(day).cast("bigint") * 86400
    first = F.min("landed_at").over(Window.partitionBy("file_name"))
    return deliveries.select(
        "file_name", "landed_at", day.alias("feed_day"), "n_rows",
        F.floor(lag_seconds / 3600).cast("bigint").alias("lag_hours"),
        (F.col("landed_at") > first).alias("redelivery"))


def late_reports(incidents: DataFrame) -> DataFrame:
    """``(feed_day, n, n_untimed, n_late, max_lag_days)`` over loaded incidents.

    Late means the event's UTC date is before the file's feed day.
    """
    day = feed_day("file_name")
    when = event_date("cdatetime")
    timed = incidents.select(day.alias("feed_day"), when.alias("event_date"))
    late = F.col("event_date") < F.col("feed_day")
    return timed.groupBy("feed_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_date").isNull()).alias("n_untimed"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.datediff("feed_day", "event_date"))).cast("int")
        .alias("max_lag_days"))


def beat_district_mismatches(incidents: DataFrame) -> DataFrame:
    """``(district, n, n_mismatched)``: loaded incidents per district and how
    many carry a beat whose leading digit names another district (a beat is
    the district digit and a letter, such as ``3B``). Header lines, empty
    districts and rows shifted by a comma have no such pair and do not count."""
    leading = F.substring("beat", 1, 1)
    mismatched = leading != F.col("district")
    paired = F.col("district").rlike("^[0-9]$") & F.col("beat").rlike("^[0-9][A-Za-z]$")
    return incidents.where(paired).groupBy("district").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(mismatched).alias("n_mismatched"))


def delivery_quality_trend(figures: DataFrame) -> DataFrame:
    """``(feed_day, n_deliveries, n_rows, n_malformed, n_unmatched,
    malformed_share, unmatched_share)`` from per-delivery figures, to watch
    the health of the sources day by day. Shares are over all rows of the
    day's deliveries."""
    daily = figures.groupBy(feed_day("file_name").alias("feed_day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_malformed").cast("bigint").alias("n_malformed"),
        F.sum("n_unmatched").cast("bigint").alias("n_unmatched"))
    return daily.select(
        "*", (F.col("n_malformed") / F.col("n_rows")).cast("double").alias("malformed_share"),
        (F.col("n_unmatched") / F.col("n_rows")).cast("double").alias("unmatched_share"))
