"""Days that stand out from the weeks before, and forecasts for the week ahead.

Both start from daily counts, which have one row per day and group whatever the
number of incidents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 28
MIN_DEVIATIONS = 3
FORECAST_DAYS = 7


def spikes(counts: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Rows of ``(feed_day, district, category, n)`` far above the 28 days before, with ``mean_before``.

    Days without a row count as zero, so sums over the rows of a date range are
    sums over the calendar. ``first_day`` starts the calendar; days with fewer
    than 28 before them are not judged. A spike has n above the mean by more than three
    standard deviations, tested in whole numbers so that equality is no spike.
    """
    day, n = F.unix_date("feed_day"), F.col("n").cast("decimal(12,0)")
    before = Window.partitionBy("district", "category").orderBy(day).rangeBetween(-BASELINE_DAYS, -1)
    total = F.coalesce(F.sum(n).over(before), F.lit(0).cast("decimal(22,0)"))
    squares = F.coalesce(F.sum(n * n).over(before), F.lit(0).cast("decimal(34,0)"))
    judged = counts.withColumns({"_sum": total, "_squares": squares}).where(
        F.datediff("feed_day", F.lit(first_day).cast("date")) >= BASELINE_DAYS)
    above = BASELINE_DAYS * n - F.col("_sum")
    spread = BASELINE_DAYS * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return (judged.where((above > 0) & (above * above > MIN_DEVIATIONS**2 * spread))
            .select("feed_day", "district", "category", "n",
                    (F.col("_sum").cast("double") / BASELINE_DAYS).alias("mean_before")))


def forecast(counts: DataFrame, last_day: dt.date | None, groups: list[str], by: str = "district") -> DataFrame:
    """``(feed_day, <by>, n, forecast)`` for the seven days up to ``last_day`` and every group.

    ``counts`` is ``(feed_day, <by>, n)``. The forecast is the group's daily
    mean over the four weeks before, times the weekday's usual share, learnt
    from all groups and earlier days. Without earlier days it is 0.
    """
    spark = counts.sparkSession
    if last_day is None:
        return spark.createDataFrame([], f"feed_day date, {by} string, n long, forecast double")
    start = last_day - dt.timedelta(days=FORECAST_DAYS - 1)
    past = counts.where(F.col("feed_day") < F.lit(start))
    level = (past.where(F.col("feed_day") >= F.lit(start - dt.timedelta(days=BASELINE_DAYS)))
             .groupBy(by).agg((F.sum("n") / BASELINE_DAYS).alias("level")))
    daily = past.groupBy("feed_day").agg(F.sum("n").alias("n"))
    share = (daily.groupBy(F.weekday("feed_day").alias("weekday")).agg(F.avg("n").alias("mean"))
             .withColumn("share", F.col("mean") / F.avg("mean").over(Window.partitionBy())))  # seven rows
    days = [(start + dt.timedelta(days=i), g) for i in range(FORECAST_DAYS) for g in groups]
    grid = spark.createDataFrame(days, f"feed_day date, {by} string").withColumn("weekday", F.weekday("feed_day"))
    return (grid.join(counts, ["feed_day", by], "left").join(level, by, "left").join(share, "weekday", "left")
            .select("feed_day", by, F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.col("level") * F.coalesce("share", F.lit(1.0)), F.lit(0.0)).alias("forecast")))
