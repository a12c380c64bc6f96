"""Jobs over the offence-code catalog (``code_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import session
from blotter.operators import groups, quality
from blotter.sources import catalog as catalog_source
from blotter.sources.sinks import write_table
from blotter.sources.tables import read_table


def code_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "code_lines")


def drop_empty_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog lines with at least one character."""
    return catalog_source.drop_empty_lines(code_lines(spark, tables)).select("line_no", "line")


def extract_codes(spark: SparkSession, tables: str) -> DataFrame:
    """``(line_no, code)``: the text before the first tab of each non-empty line."""
    return catalog_source.extract_codes(code_lines(spark, tables))


def code_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """``(line_no, code, prefix)``; codes under two characters give no row."""
    return groups.code_prefixes(code_lines(spark, tables))


def validate_code_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected catalog lines with their field count and reason."""
    return catalog_source.validate_code_lines(code_lines(spark, tables))


def load_codes_into(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the loaded catalog to ``<out>/codes`` and the lines set aside to
    ``<out>/rejected``; return the loaded table read back."""
    write_table(catalog_source.load_codes(lines), f"{out}/codes")
    write_table(catalog_source.validate_code_lines(lines)
                .where(F.col("reason") == "few_fields"), f"{out}/rejected")
    return spark.read.parquet(f"{out}/codes")


def load_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The five-column catalog, written as a table beside its rejected lines."""
    return load_codes_into(spark, code_lines(spark, tables), session.new_folder(spark, "catalog"))


def prefix_members(spark: SparkSession, tables: str) -> DataFrame:
    return groups.prefix_members(groups.code_prefixes(code_lines(spark, tables)))


def prefix_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return groups.prefix_sizes(groups.code_prefixes(code_lines(spark, tables)))


def distinct_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    return groups.distinct_prefixes(groups.code_prefixes(code_lines(spark, tables)))


def sort_groups(spark: SparkSession, tables: str) -> DataFrame:
    return groups.sort_groups(prefix_sizes(spark, tables))


def top_groups(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return groups.top_groups(prefix_sizes(spark, tables), k)


def bottom_groups(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return groups.bottom_groups(prefix_sizes(spark, tables), k)


def prefix_extremes_of(lines: DataFrame, set_aside: str | None = None, k: int = 3) -> DataFrame:
    """Top and bottom ``k`` prefix groups; lines whose code is too short are
    written with their line numbers to ``set_aside`` when given."""
    if set_aside is not None:
        write_table(groups.short_code_lines(lines), set_aside)
    return groups.prefix_extremes(groups.prefix_sizes(groups.code_prefixes(lines)), k)


def prefix_extremes(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The three largest and three smallest prefix groups of the catalog."""
    return prefix_extremes_of(code_lines(spark, tables),
                              session.new_folder(spark, "short-codes"), k)


def duplicate_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes on two or more loaded catalog lines."""
    return quality.duplicate_codes(catalog_source.load_codes(code_lines(spark, tables)))
