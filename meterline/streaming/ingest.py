"""Streaming ingest: delivered log lines to the typed, day-partitioned log table.

Two file-sink queries read the same landing folder: records go to the log
table partitioned by ``log_date`` and rejected lines to their own folder.  The
file sink commits each micro-batch in its metadata log and the checkpoint
records the files read, so a stop at any point and a restart leave every line
exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.access_logs import INGESTED_SCHEMA, PARSED_COLUMNS, parse_access_logs, rejected_log_lines
from meterline.sources.sinks import read_sink
from meterline.streaming.landing import read_landing_stream


@dataclass(frozen=True)
class IngestPaths:
    table: str
    rejects: str
    checkpoints: str


def run_ingest(spark: SparkSession, landing: str, paths: IngestPaths, max_files_per_trigger: int = 1) -> None:
    """Ingest every file now in ``landing`` that earlier runs did not, then stop."""
    lines = read_landing_stream(spark, landing, max_files_per_trigger)
    records = (parse_access_logs(lines).writeStream.format("parquet").partitionBy("log_date")
               .option("checkpointLocation", f"{paths.checkpoints}/records").trigger(availableNow=True)
               .start(paths.table))
    rejects = (rejected_log_lines(lines).writeStream.format("parquet")
               .option("checkpointLocation", f"{paths.checkpoints}/rejects").trigger(availableNow=True)
               .start(paths.rejects))
    records.awaitTermination()
    rejects.awaitTermination()


def read_ingested(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The log table as committed by the stream."""
    return read_sink(spark, paths.table, INGESTED_SCHEMA).select(*PARSED_COLUMNS)
