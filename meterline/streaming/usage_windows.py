"""Streaming usage in tumbling windows per workspace and SKU.

Each micro-batch stores its own sums per window, workspace and client address
under its batch id, and a retried batch rewrites them whole.  Reading adds up
the batches.  Every line counts in its window however late it arrives, and a
line from a wrong clock touches no other window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.operators.attribution import credit_requests
from meterline.operators.egress import classifier_for
from meterline.operators.usage import PERIOD_KEY, usage_totals
from meterline.operators.workspaces import name_lengths
from meterline.plans.billing import usage_from_totals
from meterline.settings import GRID_ORIGIN
from meterline.sources.access_logs import parse_access_logs
from meterline.sources.sinks import read_sink
from meterline.streaming.landing import read_landing_stream

SUMS_SCHEMA = (
    StructType().add("workspace", "string").add("interval_start", "timestamp").add("interval_end", "timestamp")
    .add("via_key", "boolean").add("remoteip", "string").add("calls", "long").add("bytes", "long"))


def run_usage_windows(spark: SparkSession, landing: str, workspaces: DataFrame, out: str, checkpoint: str,
                      period: timedelta = timedelta(days=1), max_files_per_trigger: int = 1) -> None:
    """Meter every file now in ``landing``, adding its sums under ``out``, then stop."""
    lengths = name_lengths(workspaces)
    seconds = int(period.total_seconds())
    # Windows lie on the billing grid, not on one that starts in 1970.
    grid_offset = int(GRID_ORIGIN.timestamp()) % seconds
    window = F.window("request_ts", f"{seconds} seconds", startTime=f"{grid_offset} seconds")

    def store_sums(lines: DataFrame, batch_id: int) -> None:
        logs = parse_access_logs(lines).where(F.col("request_ts").isNotNull()).select(
            "key", "request_uri", "remoteip", "bytessent",
            window.start.alias("interval_start"), window.end.alias("interval_end"))
        sums = usage_totals(credit_requests(logs, workspaces, lengths))
        sums.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (read_landing_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(store_sums)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_usage_windows(spark: SparkSession, out: str, ip_ranges: DataFrame, home_region: str) -> DataFrame:
    """Calls and GiB per (workspace, window, sku) over all batches stored so far."""
    totals = read_sink(spark, out, SUMS_SCHEMA).groupBy(*PERIOD_KEY, "via_key", "remoteip").agg(
        F.sum("calls").alias("calls"), F.sum("bytes").alias("bytes"))
    usage = usage_from_totals(totals, classifier_for(ip_ranges, home_region)).usage
    return usage.select("workspace", F.col("interval_start").alias("window_start"),
                        F.col("interval_end").alias("window_end"), "sku", "quantity")
