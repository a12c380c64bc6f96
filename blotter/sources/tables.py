"""Reading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """``<tables>/<name>.parquet`` as a DataFrame; columns are pruned and
    filters pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(tables, name))
