"""The daily category report, kept correct as deliveries stream in, with a log of changed figures.

A figure is the number of matched pairs of a feed day, district and category. A
delivery adds its share and takes back the share of the delivery it replaces.
The state is the shares of every file's current delivery, laid out by feed day.
A file always belongs to one day, so a micro-batch reads and rewrites only the
days it touches. All it writes goes into folders named by its number, which a
replay overwrites, so restarts neither skip nor repeat a delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import feed_day
from blotter.operators import matching
from blotter.operators.broadcast import broadcast_bounded
from blotter.sources.catalog import load_codes
from blotter.sources.feed import load_incidents, validate_incident_lines
from blotter.sources.sinks import path_exists
from blotter.streaming.source import feed_stream, run_until_caught_up

DELIVERY = ["file_name", "landed_at"]
FIGURE = ["feed_day", "district", "category"]
# A delivery without any matched pair has one row with n = 0 and no district.
SHARES = "file_name STRING, landed_at TIMESTAMP, feed_day DATE, district STRING, category STRING, n BIGINT"
DAYS = "day STRING, written BIGINT"
LOG = f"{SHARES.removesuffix('n BIGINT')}n_before BIGINT, n_after BIGINT"


def delivery_shares(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """What each delivery in ``rows`` contributes to each figure; rows equal in line number count once.

    Only that needs the lines shuffled. With many codes, counting lines per code
    would hardly make them fewer, so each line looks up its categories by itself.
    """
    once = load_incidents(rows).select(*DELIVERY, "line_no", "district", "ucr_ncic_code").distinct()
    counts = matching.match_lines(once, lookup, [*DELIVERY, "district"])
    return (rows.select(*DELIVERY).distinct().join(counts, DELIVERY, "left")
            .select(*DELIVERY, feed_day("file_name").alias("feed_day"), "district", "category",
                    F.coalesce("n", F.lit(0)).alias("n")))


def revise(current: DataFrame, arriving: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changed figures, and the shares of every file's current delivery afterwards.

    Deliveries apply whole, in landing order, ties by file name. One that landed
    before its file's current delivery, or with it, changes nothing.
    """
    standing = current.groupBy("file_name").agg(F.max("landed_at").alias("standing"))
    fresh = (arriving.join(standing, "file_name", "left")
             .where(F.col("standing").isNull() | (F.col("landed_at") > F.col("standing"))).drop("standing"))
    shares = current.unionByName(fresh)
    following = (shares.select(*DELIVERY).distinct().withColumn(
        "replaced_at", F.lead("landed_at").over(Window.partitionBy("file_name").orderBy("landed_at"))))
    dated = shares.join(following, DELIVERY)
    taken_back = dated.where("replaced_at is not null").select(
        "file_name", F.col("replaced_at").alias("landed_at"), *FIGURE, (-F.col("n")).alias("change"))
    added = fresh.select(*DELIVERY, *FIGURE, F.col("n").alias("change"))
    base = current.select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp").alias("landed_at"),
                          *FIGURE, F.col("n").alias("change"))
    changes = (base.unionByName(added).unionByName(taken_back).where("category is not null")
               .groupBy(*DELIVERY, *FIGURE).agg(F.sum("change").alias("change")))
    # What stood before has no landing time and sorts first.
    in_order = Window.partitionBy(*FIGURE).orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    log = (changes.withColumn("n_after", F.sum("change").over(in_order))
           .where("file_name is not null and change != 0")
           .select(*DELIVERY, *FIGURE, (F.col("n_after") - F.col("change")).alias("n_before"), "n_after"))
    return log, dated.where("replaced_at is null").drop("replaced_at")


def _day(column: str = "feed_day") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


def _days(spark: SparkSession, out: str, epoch_id: int) -> dict[str, int]:
    """For each feed day the micro-batch, up to ``epoch_id``, that last wrote its shares."""
    path = f"{out}/days/epoch={epoch_id}"
    rows = spark.read.schema(DAYS).parquet(path).collect() if path_exists(spark, path) else []
    return {r.day: r.written for r in rows}


def _read_shares(spark: SparkSession, out: str, days: dict[str, int]) -> DataFrame:
    paths = [f"{out}/shares/epoch={epoch}/day={day}" for day, epoch in days.items()]
    return spark.read.schema(SHARES).parquet(*paths) if paths else spark.createDataFrame([], SHARES)


def revise_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, lookup: DataFrame, out: str) -> None:
    """Apply one micro-batch of deliveries to the report and log what it changed."""
    delivery_shares(batch, lookup).write.mode("overwrite").parquet(f"{out}/arrived/epoch={epoch_id}")
    validate_incident_lines(batch).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch_id}")
    arriving = spark.read.schema(SHARES).parquet(f"{out}/arrived/epoch={epoch_id}")
    touched = [r.day for r in arriving.select(_day().alias("day")).distinct().collect()]
    days = _days(spark, out, epoch_id - 1)
    log, current = revise(_read_shares(spark, out, {d: e for d, e in days.items() if d in touched}), arriving)
    log.write.mode("overwrite").parquet(f"{out}/log/epoch={epoch_id}")
    current.withColumn("day", _day()).write.mode("overwrite").partitionBy("day").parquet(f"{out}/shares/epoch={epoch_id}")
    days |= dict.fromkeys(touched, epoch_id)
    spark.createDataFrame(list(days.items()), DAYS).coalesce(1).write.mode("overwrite").parquet(f"{out}/days/epoch={epoch_id}")


def stream_revisions(spark: SparkSession, code_lines: DataFrame, landing: str, out: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Apply every delivery landed under ``landing``. Each file there holds whole deliveries."""
    codes = load_codes(code_lines)
    lookup = matching.category_lookup(codes).persist()
    try:
        lookup = broadcast_bounded(lookup, bound_by=codes.select("code"))
        query = (feed_stream(spark, landing, max_files_per_trigger).writeStream
                 .foreachBatch(lambda batch, epoch_id: revise_batch(spark, batch, epoch_id, lookup, out))
                 .option("checkpointLocation", f"{out}/checkpoint")
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)
    finally:
        lookup.unpersist()


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The current report: ``(feed_day, district, category, n)``."""
    last = spark.read.schema(f"{DAYS}, epoch BIGINT").parquet(f"{out}/days").select(F.max("epoch")).first()[0]
    return (_read_shares(spark, out, _days(spark, out, last)).where("category is not null")
            .groupBy(*FIGURE).agg(F.sum("n").alias("n")))


def run_revisions(spark: SparkSession, code_lines: DataFrame, landing: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed delivery and return the whole log of changed figures."""
    stream_revisions(spark, code_lines, landing, out, max_files_per_trigger)
    return spark.read.schema(LOG).parquet(f"{out}/log").select(*DELIVERY, *FIGURE, "n_before", "n_after")
