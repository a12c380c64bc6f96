"""Reading delimited text files as physical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per physical line of the file(s) at ``path``.

    LF, CR and CR LF all end a line and a final line break adds no row. Blank
    lines and lines of spaces are rows too: nothing is trimmed, skipped,
    unquoted or typed. Large files are split across tasks by the text source.
    """
    return spark.read.text(path)
