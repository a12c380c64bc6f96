"""Loading deliveries into an incident table, replacing earlier deliveries.

Every micro-batch writes what it loaded, what it set aside and which deliveries
it saw into folders of its own, which a replay overwrites. The tables are read
through the newest delivery of each file. So a delivery may come in several
files and micro-batches, and neither the order of deliveries nor restarts
change the result. The checkpoint records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.broadcast import broadcast_bounded
from blotter.sources.feed import (
    INCIDENT_FIELDS,
    latest_deliveries,
    load_incidents,
    validate_incident_lines,
)
from blotter.streaming.source import feed_stream, run_until_caught_up

# Schemas of the written tables, so that a table without any row yet (no data
# file) still reads as an empty table.
INCIDENT_TABLE = ", ".join(
    ["file_name STRING", "line_no BIGINT", "landed_at TIMESTAMP"]
    + [f"{name} STRING" for name in INCIDENT_FIELDS])
QUARANTINE_TABLE = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, reason STRING"
DELIVERIES_TABLE = "file_name STRING, landed_at TIMESTAMP"


def ingest_batch(batch: DataFrame, epoch_id: int, out: str) -> None:
    """Add one micro-batch of deliveries to the tables under ``out``."""
    rows = latest_deliveries(batch)
    tables = {"incidents": load_incidents(rows), "quarantine": validate_incident_lines(rows),
              "deliveries": rows.select("file_name", "landed_at").distinct()}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch_id}")


def stream_ingest(spark: SparkSession, landing: str, out: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Ingest every delivery landed under ``landing`` into ``out``."""
    query = (feed_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, epoch_id: ingest_batch(batch, epoch_id, out))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def _read_current(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Rows of each file's newest delivery, each line once."""
    newest = (spark.read.schema(DELIVERIES_TABLE).parquet(f"{out}/deliveries")
              .groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))
    table = spark.read.schema(schema).parquet(f"{out}/{name}").drop("epoch")
    return (table.join(broadcast_bounded(newest), ["file_name", "landed_at"], "left_semi")
            .dropDuplicates(["file_name", "line_no"]))


def read_incident_table(spark: SparkSession, out: str) -> DataFrame:
    """The ingested incidents of every file's newest delivery."""
    return _read_current(spark, out, "incidents", INCIDENT_TABLE).select(
        "file_name", "line_no", "landed_at", *INCIDENT_FIELDS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The malformed lines of every file's newest delivery, with the reason."""
    return _read_current(spark, out, "quarantine", QUARANTINE_TABLE)


def run_ingest(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Ingest every landed delivery and return the incident table."""
    stream_ingest(spark, landing, out)
    return read_incident_table(spark, out)
