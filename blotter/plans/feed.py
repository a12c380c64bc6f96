"""Jobs over the incident feed (``incident_lines``), alone or with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import session
from blotter.functions.times import feed_day
from blotter.operators import batches, groups, matching, quality, sketches
from blotter.sources import feed as feed_source
from blotter.sources.catalog import load_codes
from blotter.sources.sinks import write_table
from blotter.sources.tables import read_table


def incident_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "incident_lines")


def incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Loaded feed incidents, every delivery and duplicate included."""
    return feed_source.load_incidents(incident_lines(spark, tables))


def codes(spark: SparkSession, tables: str) -> DataFrame:
    return load_codes(read_table(spark, tables, "code_lines"))


def count_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``(table_name, n)`` for the catalog and the feed; nothing parsed."""
    def counted(name: str) -> DataFrame:
        return read_table(spark, tables, name).agg(
            F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
    return counted("code_lines").unionByName(counted("incident_lines"))


def load_incidents_into(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write loaded incidents to ``<out>/incidents`` and the rows set aside to
    ``<out>/rejected``; return the loaded table read back."""
    write_table(feed_source.load_incidents(lines), f"{out}/incidents")
    write_table(feed_source.validate_incident_lines(lines), f"{out}/rejected")
    return spark.read.parquet(f"{out}/incidents")


def load_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """The nine-column incident table, with malformed rows set aside."""
    return load_incidents_into(spark, incident_lines(spark, tables),
                               session.new_folder(spark, "feed"))


def validate_incident_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that cannot be loaded, written to their own quarantine table."""
    out = session.new_folder(spark, "quarantine")
    write_table(feed_source.validate_incident_lines(incident_lines(spark, tables)), out)
    return spark.read.parquet(out)


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """``(code, district)`` of every loaded incident, duplicates kept."""
    return incidents(spark, tables).select(F.col("ucr_ncic_code").alias("code"), "district")


def latest_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return feed_source.latest_deliveries(incident_lines(spark, tables))


def typed_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return feed_source.typed_incidents(incidents(spark, tables))


def top_codes(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` codes with the most loaded incident rows."""
    counts = incidents(spark, tables).groupBy("ucr_ncic_code").agg(
        F.count(F.lit(1)).alias("n"))
    return groups.ranked_top(counts, k, True, "ucr_ncic_code")


def delivery_lags(spark: SparkSession, tables: str) -> DataFrame:
    return quality.delivery_lags(incident_lines(spark, tables))


def newest_incidents(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    """Loaded incidents of each file's newest delivery, once per line number,
    with ``file_name``, ``line_no`` and ``columns``."""
    rows = feed_source.newest_delivery_rows(incident_lines(spark, tables))
    return feed_source.once_per_line(feed_source.load_incidents(rows), columns)


def late_reports(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_reports(newest_incidents(spark, tables, ["cdatetime"]))


def malformed_rate_by_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Per-delivery quality figures, written to a monitoring table."""
    figures = quality.delivery_quality(incident_lines(spark, tables), codes(spark, tables))
    out = session.new_folder(spark, "delivery-quality")
    write_table(figures, out)
    return spark.read.parquet(out)


def split_batches(spark: SparkSession, tables: str) -> DataFrame:
    return batches.split_batches(incident_lines(spark, tables))


def random_split_batches(spark: SparkSession, tables: str) -> DataFrame:
    return batches.random_split_batches(incident_lines(spark, tables))


def batch_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return batches.batch_sizes(batches.split_batches(incident_lines(spark, tables)))


def range_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Loaded incidents in six contiguous district ranges."""
    narrow = incidents(spark, tables).select(
        "file_name", "line_no", "landed_at", "district", "ucr_ncic_code")
    return batches.range_partition(narrow, "district", 6)


def approx_distinct_codes_by_district(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_distinct_by(incidents(spark, tables), "district", "ucr_ncic_code")


def approx_heavy_codes(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.heavy_hitters(incidents(spark, tables), "ucr_ncic_code", 0.01)


def enrich_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return matching.enrich_incidents(incidents(spark, tables), codes(spark, tables))


def unmatched_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return matching.unmatched_incidents(incidents(spark, tables), codes(spark, tables))


def code_prefix_incident_counts(spark: SparkSession, tables: str) -> DataFrame:
    return matching.code_prefix_incident_counts(incidents(spark, tables), codes(spark, tables))


def daily_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Matched pairs per feed day, district and category over newest deliveries."""
    loaded = newest_incidents(spark, tables, ["district", "ucr_ncic_code"])
    with_day = loaded.withColumn("feed_day", feed_day("file_name"))
    return matching.match_counts(with_day, codes(spark, tables), ["feed_day", "district"])


def unmatched_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Feed incidents per code missing from the catalog."""
    return matching.unmatched_code_counts(incidents(spark, tables), codes(spark, tables))


def beat_district_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Per district, loaded feed incidents whose beat names another district."""
    return quality.beat_district_mismatches(incidents(spark, tables))


def delivery_quality_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed day, malformed and unmatched rows across that day's deliveries."""
    return quality.delivery_quality_trend(
        quality.delivery_quality(incident_lines(spark, tables), codes(spark, tables)))
