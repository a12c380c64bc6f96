"""The per-batch category reports over the whole feed.

The feed is split into five reproducible batches by the md5 of each line.
Rather than one job per batch, each rescanning the feed, ``batch`` is a
column: one scan parses the feed, incidents are counted per
``(batch, district, code)`` inside each task, the small counts meet the
broadcast catalog, and the reports are written with ``partitionBy("batch")``
so every batch lands in ``<root>/batch=<n>``. That one scan also keeps the
malformed lines, with the reason they are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import session
from blotter.functions.fields import delimited_fields
from blotter.operators import batches, matching, reports
from blotter.operators.broadcast import broadcast_bounded
from blotter.sources import catalog as catalog_source
from blotter.sources import feed as feed_source
from blotter.sources.sinks import path_exists, read_partitioned_lines, write_lines, write_table
from blotter.sources.tables import read_table
from blotter.sources.text import read_lines

# Text forms of the two reports, parsed back after writing. A district is a
# comma-split field and holds no comma; a category may.
LIST_LINE = r"(?s)^\((.*?),(.*)\)$"
COUNT_LINE = r"(?s)^\[(.*?),(.*),(\d+)\]$"


def sift_lines(incident_lines: DataFrame, keep: Sequence[str] = feed_source.DELIVERY_KEYS) -> DataFrame:
    """The whole feed in one scan: ``(batch, district, _code, rejected, _hits)``.

    Loadable incidents are counted by batch, district and code. A malformed line
    stays a row, described by ``rejected``: its ``keep`` columns, text, number of
    fields and reason. ``_hits`` counts its copies.
    """
    parsed = batches.split_batches(feed_source.parse_incident_lines(incident_lines))
    parsed = parsed.withColumn("reason", feed_source.rejection_reason())
    loads = F.col("reason").isNull()
    split = parsed.select(
        "batch", F.when(loads, delimited_fields("line", feed_source.COMMA)).alias("fields"),
        F.when(~loads, F.struct(*keep, "line", F.col("n_fields").alias("fields"), "reason")).alias("rejected"))
    at = feed_source.INCIDENT_FIELDS.index
    return (split.groupBy("batch", F.get("fields", at("district")).alias("district"),
                          F.get("fields", at("ucr_ncic_code")).alias("_code"), "rejected")
            .agg(F.count(F.lit(1)).alias("_hits")))


def _sifted(spark: SparkSession, incident_lines: DataFrame, folder: str,
            keep: Sequence[str] = feed_source.DELIVERY_KEYS) -> tuple[DataFrame, DataFrame]:
    """Counted incidents and malformed lines, both read from what one scan wrote to ``folder``."""
    write_table(sift_lines(incident_lines, keep), folder)
    sifted = spark.read.parquet(folder)
    copies = F.explode(F.array_repeat("rejected", F.col("_hits").cast("int")))
    return (sifted.where("rejected is null").drop("rejected"),
            sifted.where("rejected is not null").select(copies.alias("r")).select("r.*"))


def batched_counts(hits: DataFrame, codes: DataFrame) -> DataFrame:
    """``(batch, district, category, n)``: matched pairs per batch, district and category."""
    lookup = broadcast_bounded(matching.category_lookup(codes), bound_by=codes.select("code"))
    return matching.match_hits(hits, lookup, ["batch", "district"])


def write_batch_lists(spark: SparkSession, counts: DataFrame, root: str) -> DataFrame:
    """Write '(district,categories)' lines into ``<root>/batch=<n>`` and return
    ``(batch, district, categories)`` parsed back from the written text."""
    lists = reports.category_lists(counts, ["batch", "district"])
    write_lines(lists.select(reports.list_line().alias("value"), "batch"), root, "batch")
    back = read_partitioned_lines(spark, root, "batch")
    return back.select("batch",
                       F.regexp_extract("value", LIST_LINE, 1).alias("district"),
                       F.regexp_extract("value", LIST_LINE, 2).alias("categories"))


def write_batch_counts(spark: SparkSession, counts: DataFrame, root: str) -> DataFrame:
    """Write '[district,category,n]' lines into ``<root>/batch=<n>`` and return
    ``(batch, district, category, n)`` parsed back from the written text."""
    write_lines(counts.select(reports.count_line().alias("value"), "batch"), root, "batch")
    back = read_partitioned_lines(spark, root, "batch")
    return back.select("batch",
                       F.regexp_extract("value", COUNT_LINE, 1).alias("district"),
                       F.regexp_extract("value", COUNT_LINE, 2).alias("category"),
                       F.regexp_extract("value", COUNT_LINE, 3).cast("bigint").alias("n"))


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "code_lines"), read_table(spark, tables, "incident_lines")


def _fail_if_exists(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def _counts_beside(spark: SparkSession, code_lines: DataFrame, incident_lines: DataFrame, root: str) -> DataFrame:
    """Batch counts for a report at ``root``; malformed lines are written beside it."""
    _fail_if_exists(spark, root, f"{root}-rejected", f"{root}-sifted")
    hits, rejected = _sifted(spark, incident_lines, f"{root}-sifted")
    write_table(_short_code_lines(code_lines), f"{root}-rejected/codes")
    write_table(rejected, f"{root}-rejected/incidents")
    return batched_counts(hits, catalog_source.load_codes(code_lines))


def _short_code_lines(code_lines: DataFrame, line_no: str | None = "line_no") -> DataFrame:
    return catalog_source.validate_code_lines(code_lines, line_no=line_no).where(F.col("reason") == "few_fields")


def batch_category_lists_to(spark: SparkSession, code_lines: DataFrame,
                            incident_lines: DataFrame, root: str) -> DataFrame:
    return write_batch_lists(spark, _counts_beside(spark, code_lines, incident_lines, root), root)


def batch_category_counts_to(spark: SparkSession, code_lines: DataFrame,
                             incident_lines: DataFrame, root: str) -> DataFrame:
    return write_batch_counts(spark, _counts_beside(spark, code_lines, incident_lines, root), root)


def batch_category_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch and district, the sorted list of matched categories."""
    return batch_category_lists_to(spark, *_inputs(spark, tables),
                                   session.new_folder(spark, "batch-lists"))


def batch_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch, district and category, the number of matched pairs."""
    return batch_category_counts_to(spark, *_inputs(spark, tables),
                                    session.new_folder(spark, "batch-counts"))


def write_reports(spark: SparkSession, code_lines: DataFrame, incident_lines: DataFrame, root: str,
                  line_no: str | None = "line_no",
                  keep: Sequence[str] = feed_source.DELIVERY_KEYS) -> tuple[DataFrame, DataFrame]:
    """Write both batch reports from one scan of the feed; return lists and counts read back.

    The list report goes to ``<root>/lists`` and the count report to
    ``<root>/counts``, both derived from the counts in ``<root>/batch_counts``,
    so they see identical batches. Malformed lines go to ``<root>/rejected_codes``
    and ``<root>/rejected_incidents``. Nothing is written when any of these
    folders exists.
    """
    names = ("sifted", "batch_counts", "lists", "counts", "rejected_codes", "rejected_incidents")
    _fail_if_exists(spark, *[f"{root}/{name}" for name in names])
    hits, rejected = _sifted(spark, incident_lines, f"{root}/sifted", keep)
    write_table(_short_code_lines(code_lines, line_no), f"{root}/rejected_codes")
    write_table(rejected, f"{root}/rejected_incidents")
    write_table(batched_counts(hits, catalog_source.load_codes(code_lines, line_no=line_no)), f"{root}/batch_counts")
    counts = spark.read.parquet(f"{root}/batch_counts")
    return write_batch_lists(spark, counts, f"{root}/lists"), write_batch_counts(spark, counts, f"{root}/counts")


def run_reports(spark: SparkSession, catalog_path: str, feed_path: str, root: str) -> DataFrame:
    """Both batch reports from one read of the stored catalog and feed tables.

    Returns ``(batch, district, category, n, items)``: ``n`` from the written
    count report and ``items`` the category's occurrences in its written list.
    """
    lists, written = write_reports(spark, spark.read.parquet(catalog_path), spark.read.parquet(feed_path), root)
    items = reports.listed_items(lists, written, ["batch", "district"])
    return written.join(items, ["batch", "district", "category"], "full_outer").select(
        "batch", "district", "category", "n", "items")


def run_text_reports(spark: SparkSession, catalog_path: str, feed_path: str, root: str) -> DataFrame:
    """Both batch reports straight from text: a catalog file and a folder of delivered incident files.

    How lines are spread over files does not matter; a malformed one is set
    aside with the file it came from. Returns every written line as
    ``(report, batch, value)``.
    """
    code_lines = read_lines(spark, catalog_path).select(F.col("value").alias("line"))
    incident_lines = read_lines(spark, feed_path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"))
    write_reports(spark, code_lines, incident_lines, root, line_no=None, keep=("file_name",))
    lines = [read_partitioned_lines(spark, f"{root}/{name}", "batch").select(F.lit(name).alias("report"), "batch", "value")
             for name in ("lists", "counts")]
    return lines[0].unionByName(lines[1])


def report_entry(spark: SparkSession, tables: str) -> DataFrame:
    """Both batch reports, lists and counts, on the same five batches."""
    return run_reports(spark, f"{tables.rstrip('/')}/code_lines.parquet",
                       f"{tables.rstrip('/')}/incident_lines.parquet",
                       session.new_folder(spark, "reports"))


def reuse_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch counts run one batch at a time against a cached catalog lookup.

    This is the arrival-by-arrival form: each batch is its own job, as when
    batches land on different days, and the catalog lookup is built once,
    kept in memory (spilling to disk) across them and released after the
    last. Returns ``(batch, district, category, n)`` read back from the
    per-batch tables.
    """
    code_lines, incident_lines = _inputs(spark, tables)
    codes = catalog_source.load_codes(code_lines)
    root = session.new_folder(spark, "batch-runs")
    # Narrow counted rows are laid out by batch once, and each run reads its own.
    hits = sift_lines(incident_lines).where("rejected is null").drop("rejected")
    write_table(hits, f"{root}/hits", ["batch"])
    with batches.cached(matching.category_lookup(codes)) as lookup:
        lookup = broadcast_bounded(lookup, bound_by=codes.select("code"))
        for batch in range(5):
            one = spark.read.parquet(f"{root}/hits").where(F.col("batch") == batch)
            write_table(matching.match_hits(one, lookup, ["district"]), f"{root}/reports/batch={batch}")
    return _read_batch_tables(spark, f"{root}/reports")


def _read_batch_tables(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select(
        F.col("batch").cast("bigint").alias("batch"), "district", "category", "n")
