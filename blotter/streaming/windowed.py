"""Daily event-time incident counts per district with a three-day watermark.

Deliveries apply in landing order, ties by file name, however many of them a
micro-batch brings. The watermark of a delivery is the greatest event time of
all earlier ones minus three days; a row whose day window ends at or before it
is dropped as late. Windows stay open until the watermark passes their end and
are then emitted once. A micro-batch writes the windows it emits and those it
leaves open into a folder named by its number, which a replay overwrites, so a
restarted query resumes with the same windows and the same watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.feed import load_incidents, typed_incidents
from blotter.sources.sinks import path_exists
from blotter.streaming.source import FILES_PER_BATCH, feed_stream, run_until_caught_up

DELIVERY = ["file_name", "landed_at"]
WINDOW = ["window_start", "window_end", "district"]
# ``latest`` is the greatest event time in the window.
COUNTS = "window_start TIMESTAMP, window_end TIMESTAMP, district STRING, n BIGINT, latest TIMESTAMP"
WINDOWS = f"{COUNTS}, emitted BOOLEAN"


def delivery_windows(rows: DataFrame, width: str = "1 day") -> DataFrame:
    """``(file_name, landed_at, window_start, window_end, district, n, latest)`` of some deliveries."""
    timed = typed_incidents(load_incidents(rows)).where("event_time is not null")
    counts = (timed.groupBy(*DELIVERY, F.window("event_time", width).alias("window"), "district")
              .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("latest")))
    return counts.select(*DELIVERY, F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "district", "n", "latest")


def advance(still_open: DataFrame, arriving: DataFrame, delay: str = "3 days") -> DataFrame:
    """The open windows after some more deliveries, with ``emitted`` for those that are final now.

    The window with the greatest event time so far is always open, so the open
    windows tell the watermark too.
    """
    before = still_open.agg(F.max("latest").alias("before"))
    earlier = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    # One row per delivery of the micro-batch.
    watermarks = (arriving.groupBy(*DELIVERY).agg(F.max("latest").alias("latest")).crossJoin(before)
                  .select(*DELIVERY, (F.greatest("before", F.max("latest").over(earlier))
                                      - F.expr(f"interval {delay}")).alias("watermark")))
    in_time = arriving.join(watermarks, DELIVERY).where("watermark is null or window_end > watermark")
    windows = (still_open.unionByName(in_time.select(still_open.columns)).groupBy(*WINDOW)
               .agg(F.sum("n").alias("n"), F.max("latest").alias("latest")))
    after = (still_open.select("latest").union(arriving.select("latest"))
             .agg((F.max("latest") - F.expr(f"interval {delay}")).alias("watermark")))
    return windows.crossJoin(after).select(*still_open.columns, (F.col("window_end") <= F.col("watermark")).alias("emitted"))


def _open_windows(spark: SparkSession, out: str, epoch_id: int) -> DataFrame:
    path = f"{out}/windows/epoch={epoch_id}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(WINDOWS).parquet(path).where("not emitted").drop("emitted")


def count_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, out: str, delay: str) -> None:
    """Add one micro-batch of deliveries to the windows under ``out``."""
    arrived = f"{out}/arrived/epoch={epoch_id}"
    delivery_windows(batch).write.mode("overwrite").parquet(arrived)
    arriving = spark.read.schema(f"file_name STRING, landed_at TIMESTAMP, {COUNTS}").parquet(arrived)
    windows = advance(_open_windows(spark, out, epoch_id - 1), arriving, delay)
    windows.coalesce(1).write.mode("overwrite").parquet(f"{out}/windows/epoch={epoch_id}")


def stream_windowed_counts(spark: SparkSession, landing: str, out: str, delay: str = "3 days",
                           max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Count every delivery landed under ``landing``. Each file there holds whole deliveries."""
    query = (feed_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, epoch_id: count_batch(spark, batch, epoch_id, out, delay))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def read_windows(spark: SparkSession, out: str) -> DataFrame:
    """Emitted windows plus those that the last micro-batch left open."""
    windows = spark.read.schema(f"{WINDOWS}, epoch BIGINT").parquet(f"{out}/windows")
    last = windows.select(F.max("epoch")).first()[0]
    return windows.where(F.col("emitted") | (F.col("epoch") == last)).select(*WINDOW, "n")


def run_windowed_counts(spark: SparkSession, landing: str, out: str,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Count every landed delivery and return all windows, final or still open."""
    stream_windowed_counts(spark, landing, out, max_files_per_trigger=max_files_per_trigger)
    return read_windows(spark, out).select("window_start", "window_end", "district", "n")
