"""The feed as a stream of deliveries.

Deliveries land in a folder as files, one or more per delivery, holding the
raw feed rows (``file_name, line_no, line, landed_at``). The file source
picks up new files in modification-time order and never splits a file
across micro-batches, so a delivery written as one file arrives as one unit.
Progress is recorded in each query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FEED_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"
# Bounds what one micro-batch of a job with state has to hold.
FILES_PER_BATCH = 64


def feed_stream(spark: SparkSession, landing: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw feed rows from the Parquet files under ``landing``."""
    reader = (spark.readStream.schema(FEED_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
