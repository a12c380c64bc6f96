"""Per-delivery category reports and running totals as deliveries land.

Each micro-batch is loaded, matched to the cached catalog lookup and counted
per delivery, district and category; a delivery's report adds up its shares. Each delivery's report lines go to their own folder
``<reports>/file_name=<file>/landed_at_us=<micros>``, written with dynamic
partition overwrite, so a replayed micro-batch rewrites exactly the folders
of its own deliveries and nothing else.

The running totals keep one count per district and category across micro-batches
and publish the full table after each delivery. A micro-batch starts from the
totals in the folder of the one before it, so a replay counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import matching, reports
from blotter.operators.broadcast import broadcast_bounded
from blotter.plans.batch_reports import COUNT_LINE, LIST_LINE
from blotter.sources.catalog import load_codes
from blotter.sources.feed import load_incidents, validate_incident_lines
from blotter.sources.sinks import path_exists
from blotter.streaming.source import FILES_PER_BATCH, feed_stream, run_until_caught_up

DELIVERY = ["file_name", "landed_at"]
DELIVERY_FOLDERS = ["file_name", "landed_at_us"]
SHARES = ("file_name STRING, landed_at TIMESTAMP, district STRING, category STRING, n BIGINT, "
          "epoch BIGINT")
TOTALS = "file_name STRING, landed_at TIMESTAMP, district STRING, category STRING, n BIGINT"


def delivery_counts(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(file_name, landed_at, district, category, n)`` for one micro-batch."""
    loaded = load_incidents(rows, keep=tuple(DELIVERY))
    return matching.match_counts_with(loaded, lookup, [*DELIVERY, "district"])


def _write_by_delivery(lines: DataFrame, out: str) -> None:
    # All lines of a delivery in one task make one file, not one for each task.
    (lines.withColumn("landed_at_us", F.unix_micros("landed_at"))
     .select("value", *DELIVERY_FOLDERS).repartition(*DELIVERY_FOLDERS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DELIVERY_FOLDERS).text(out))


def report_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, lookup: DataFrame, out: str,
                 render: Callable[[DataFrame], DataFrame]) -> None:
    """Add one micro-batch's share to the reports of its deliveries.

    A delivery in several files may arrive in several micro-batches. Each keeps
    its counts and its malformed lines in a folder of its own, which a replay
    overwrites, and the report is written from all shares so far."""
    delivery_counts(batch, lookup).write.mode("overwrite").parquet(f"{out}/shares/epoch={epoch_id}")
    (validate_incident_lines(batch).write.mode("overwrite")
     .parquet(f"{out}/quarantine/epoch={epoch_id}"))
    shares = spark.read.schema(SHARES).parquet(f"{out}/shares")
    arrived = shares.where(F.col("epoch") == epoch_id).select(*DELIVERY).distinct()
    counts = (shares.join(arrived, DELIVERY, "left_semi")
              .groupBy(*DELIVERY, "district", "category").agg(F.sum("n").alias("n")))
    _write_by_delivery(render(counts), f"{out}/reports")


def _stream_batches(spark: SparkSession, code_lines: DataFrame, landing: str, out: str,
                    apply: Callable[[DataFrame, int, DataFrame], None],
                    max_files_per_trigger: int | None) -> None:
    """Call ``apply`` with every micro-batch, its number and the catalog lookup."""
    codes = load_codes(code_lines)
    lookup = matching.category_lookup(codes).persist()
    try:
        lookup = broadcast_bounded(lookup, bound_by=codes.select("code"))
        query = (feed_stream(spark, landing, max_files_per_trigger).writeStream
                 .foreachBatch(lambda batch, epoch_id: apply(batch, epoch_id, lookup))
                 .option("checkpointLocation", f"{out}/checkpoint")
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)
    finally:
        lookup.unpersist()


def _stream_reports(spark: SparkSession, code_lines: DataFrame, landing: str, out: str,
                    render: Callable[[DataFrame], DataFrame],
                    max_files_per_trigger: int | None) -> None:
    def report(batch: DataFrame, epoch_id: int, lookup: DataFrame) -> None:
        report_batch(spark, batch, epoch_id, lookup, out, render)
    _stream_batches(spark, code_lines, landing, out, report, max_files_per_trigger)


def _read_reports(spark: SparkSession, out: str) -> DataFrame:
    back = spark.read.text(f"{out}/reports")
    if "landed_at_us" not in back.columns:  # no delivery had a match, so there is no folder yet
        back = back.withColumns({"file_name": F.lit(""), "landed_at_us": F.lit(0)}).limit(0)
    return (back.withColumn("file_name", F.col("file_name").cast("string"))
            .withColumn("landed_at", F.timestamp_micros(F.col("landed_at_us").cast("bigint"))))


def stream_delivery_lists(spark: SparkSession, code_lines: DataFrame, landing: str,
                          out: str, max_files_per_trigger: int | None = None) -> None:
    """Write each delivery's '(district,categories)' lines as it lands."""
    def render(counts: DataFrame) -> DataFrame:
        lists = reports.category_lists(counts, [*DELIVERY, "district"])
        return lists.select(*DELIVERY, reports.list_line().alias("value"))
    _stream_reports(spark, code_lines, landing, out, render, max_files_per_trigger)


def stream_delivery_counts(spark: SparkSession, code_lines: DataFrame, landing: str,
                           out: str, max_files_per_trigger: int | None = None) -> None:
    """Write each delivery's '[district,category,n]' lines as it lands."""
    def render(counts: DataFrame) -> DataFrame:
        return counts.select(*DELIVERY, reports.count_line().alias("value"))
    _stream_reports(spark, code_lines, landing, out, render, max_files_per_trigger)


def run_delivery_lists(spark: SparkSession, code_lines: DataFrame, landing: str,
                       out: str) -> DataFrame:
    """Process every landed delivery, then return
    ``(file_name, landed_at, district, categories)`` read back from the reports."""
    stream_delivery_lists(spark, code_lines, landing, out)
    back = _read_reports(spark, out)
    return back.select("file_name", "landed_at",
                       F.regexp_extract("value", LIST_LINE, 1).alias("district"),
                       F.regexp_extract("value", LIST_LINE, 2).alias("categories"))


def run_delivery_counts(spark: SparkSession, code_lines: DataFrame, landing: str,
                        out: str) -> DataFrame:
    """Process every landed delivery, then return
    ``(file_name, landed_at, district, category, n)`` read back from the reports."""
    stream_delivery_counts(spark, code_lines, landing, out)
    back = _read_reports(spark, out)
    return back.select("file_name", "landed_at",
                       F.regexp_extract("value", COUNT_LINE, 1).alias("district"),
                       F.regexp_extract("value", COUNT_LINE, 2).alias("category"),
                       F.regexp_extract("value", COUNT_LINE, 3).cast("bigint").alias("n"))


def totals_after_each(before: DataFrame, arriving: DataFrame) -> DataFrame:
    """``(file_name, landed_at, district, category, n)``: the full totals after each arriving delivery.

    Deliveries add up in landing order, ties by file name. ``before`` has the
    totals up to then, which are also returned, without a delivery.
    """
    matched = arriving.where("category is not null")
    groups = before.select("district", "category").union(matched.select("district", "category")).distinct()
    unchanged = arriving.select(*DELIVERY).distinct().crossJoin(groups).withColumn("n", F.lit(0).cast("bigint"))
    standing = before.select(F.lit(None).cast("string").alias("file_name"),
                             F.lit(None).cast("timestamp").alias("landed_at"), "district", "category", "n")
    changes = (standing.unionByName(matched).unionByName(unchanged)
               .groupBy(*DELIVERY, "district", "category").agg(F.sum("n").alias("n")))
    # What stood before has no landing time and sorts first.
    so_far = (Window.partitionBy("district", "category").orderBy("landed_at", "file_name")
              .rowsBetween(Window.unboundedPreceding, 0))
    return changes.withColumn("n", F.sum("n").over(so_far)).where("n > 0")


def _totals(spark: SparkSession, out: str, epoch_id: int) -> DataFrame:
    """The totals after micro-batch ``epoch_id``. They never fall, so the last are the greatest."""
    path = f"{out}/totals/epoch={epoch_id}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "district STRING, category STRING, n BIGINT")
    return spark.read.schema(TOTALS).parquet(path).groupBy("district", "category").agg(F.max("n").alias("n"))


def publish_totals(spark: SparkSession, batch: DataFrame, epoch_id: int, lookup: DataFrame, out: str) -> None:
    """Publish the full totals after each delivery of one micro-batch."""
    arrived = f"{out}/arrived/epoch={epoch_id}"
    (batch.select(*DELIVERY).distinct().join(delivery_counts(batch, lookup), DELIVERY, "left")
     .write.mode("overwrite").parquet(arrived))
    totals = totals_after_each(_totals(spark, out, epoch_id - 1), spark.read.schema(TOTALS).parquet(arrived))
    totals.write.mode("overwrite").parquet(f"{out}/totals/epoch={epoch_id}")


def stream_running_totals(spark: SparkSession, code_lines: DataFrame, landing: str,
                          out: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Keep totals across micro-batches; ``<out>/totals`` has the full table after each delivery."""
    def publish(batch: DataFrame, epoch_id: int, lookup: DataFrame) -> None:
        publish_totals(spark, batch, epoch_id, lookup, out)
    _stream_batches(spark, code_lines, landing, out, publish, max_files_per_trigger)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The newest totals: ``(district, category, n)``."""
    last = spark.read.schema(f"{TOTALS}, epoch BIGINT").parquet(f"{out}/totals").select(F.max("epoch")).first()[0]
    return _totals(spark, out, -1 if last is None else last)


def run_running_totals(spark: SparkSession, code_lines: DataFrame, landing: str,
                       out: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every landed delivery and return the totals after the last."""
    stream_running_totals(spark, code_lines, landing, out, max_files_per_trigger)
    return read_totals(spark, out)
