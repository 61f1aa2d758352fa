"""Alerts on high egress, raised while the month's logs still arrive.

A workspace's egress is counted by delivery time.  Each micro-batch stores its
bytes per workspace and instant of delivery.  Files of a stream may arrive a
little out of order, so an instant is counted once lines delivered ``settling``
later have been seen, or when the stream ends.  Each count stores the totals it
leads to with the alerts it raises, in one step, and the next one builds on
them: stops, restarts and the cut into batches change no alert.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from meterline.functions.ip import with_address
from meterline.operators.attribution import attribute_by_key
from meterline.session import EPOCH, newest_time
from meterline.settings import BYTES_PER_GIB, utc
from meterline.sources.access_logs import parse_access_logs
from meterline.sources.attempts import is_done, read_done, read_outcomes, write_attempt
from meterline.streaming.landing import read_landing_stream

SENT_SCHEMA = StructType().add("workspace", "string").add("delivered_at", "timestamp").add("bytes", "long")
ALERT_TYPE = StructType().add("level_gib", "integer").add("alerted_at", "timestamp").add("bytes", "long")
TOTAL_SCHEMA = StructType().add("workspace", "string").add("total", "long").add("alerts", ArrayType(ALERT_TYPE))


@dataclass(frozen=True)
class AlertPaths:
    sent: str
    totals: str
    checkpoint: str


class EgressAlerts:
    """One alert per workspace and level (in GiB) that its egress of requests in [``since``, ``until``) reaches."""

    def __init__(self, spark: SparkSession, workspaces: DataFrame, since: datetime, until: datetime, paths: AlertPaths,
                 levels: tuple[int, ...] = (1, 10, 100), settling: timedelta = timedelta(days=1)):
        self.spark, self.workspaces, self.paths = spark, workspaces, paths
        self.since, self.until, self.levels, self.settling = utc(since), utc(until), levels, settling

    def sent_bytes(self, lines: DataFrame) -> DataFrame:
        """Bytes per workspace and delivery instant, for requests of the month from a real address."""
        in_month = (F.col("request_ts") >= F.lit(self.since)) & (F.col("request_ts") < F.lit(self.until))
        logs = parse_access_logs(lines, keep=("delivered_at",)).where(in_month).select(
            "key", "remoteip", "bytessent", "delivered_at")
        addressed = with_address(logs, "remoteip", "ip").where("ip_family is not null")
        return attribute_by_key(addressed, self.workspaces).groupBy("workspace", "delivered_at").agg(
            F.coalesce(F.sum("bytessent"), F.lit(0)).alias("bytes"))

    def _store_batch(self, lines: DataFrame, batch_id: int) -> None:
        if not is_done(self.spark, self.paths.sent, str(batch_id)):
            # The outcome's time tells how far deliveries have got.
            newest = newest_time(lines, "delivered_at") or EPOCH
            write_attempt(self.spark, self.paths.sent, str(batch_id), newest, lambda: self.sent_bytes(lines))
        self.raise_alerts()

    def _reached(self, path: str) -> datetime:
        return newest_time(read_outcomes(self.spark, path).where("error is null"), "at") or EPOCH

    def raise_alerts(self, final: bool = False) -> None:
        """Count the instants that have settled since the last count (all with ``final``) and store new alerts."""
        counted = self._reached(self.paths.totals)
        settled = self._reached(self.paths.sent) - (timedelta(0) if final else self.settling)
        if settled > counted:
            write_attempt(self.spark, self.paths.totals, settled.isoformat(), settled, lambda: self._count(counted, settled))

    def _count(self, counted: datetime, settled: datetime) -> DataFrame:
        sent = read_done(self.spark, self.paths.sent, SENT_SCHEMA).where(
            (F.col("delivered_at") > F.lit(counted)) & (F.col("delivered_at") <= F.lit(settled)))
        # Batches may share an instant.  A workspace has at most one row a second after this.
        instants = sent.groupBy("workspace", "delivered_at").agg(F.sum("bytes").alias("bytes"))
        before = read_done(self.spark, self.paths.totals, TOTAL_SCHEMA).groupBy("workspace").agg(F.max("total").alias("before"))
        so_far = F.sum("bytes").over(Window.partitionBy("workspace").orderBy("delivered_at"))
        running = instants.join(before, "workspace", "left").withColumn("total", F.coalesce("before", F.lit(0)) + so_far)
        alerts = [F.when((F.col("total") >= level * BYTES_PER_GIB) & (F.col("total") - F.col("bytes") < level * BYTES_PER_GIB),
                         F.struct(F.lit(level).alias("level_gib"), F.col("delivered_at").alias("alerted_at"),
                                  F.col("total").alias("bytes")))
                  for level in self.levels]
        raised = F.filter(F.array(*alerts), lambda alert: alert.isNotNull())
        return running.withColumn("raised", raised).groupBy("workspace").agg(
            F.max("total").alias("total"),
            F.flatten(F.collect_list(F.when(F.size("raised") > 0, F.col("raised")))).alias("alerts"))

    def run(self, landing: str, max_files_per_trigger: int = 1, finish: bool = True) -> None:
        """Take in every file now in ``landing``; with ``finish`` the stream ends and its last instants count too."""
        lines = read_landing_stream(self.spark, landing, max_files_per_trigger)
        query = (lines.writeStream.foreachBatch(self._store_batch)
                 .option("checkpointLocation", self.paths.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        self.raise_alerts(final=finish)

    def alerts(self) -> DataFrame:
        """All alerts raised so far: the instant a level was reached and the bytes counted by then."""
        return read_done(self.spark, self.paths.totals, TOTAL_SCHEMA).select("workspace", F.inline("alerts"))
