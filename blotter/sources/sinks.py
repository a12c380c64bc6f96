"""Writing report lines and tables.

Writers never overwrite: a report goes into a new folder and the write fails
when the folder already exists. Text reports are written by the executors in
parallel, one folder per batch when a partition column is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write the single string column of ``lines`` (plus an optional partition
    column) as text files under ``path``; fail if ``path`` exists."""
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_partitioned_lines(spark: SparkSession, path: str,
                           partition_by: str | None = None) -> DataFrame:
    """Read text written by ``write_lines``; the partition column comes back
    as BIGINT."""
    df = spark.read.text(path)
    if partition_by:
        df = df.withColumn(partition_by, F.col(partition_by).cast("bigint"))
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet under ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
