"""Streaming billing: events per period, emitted once its delivery allowance has passed.

Each micro-batch parses its lines, applies the billing rules with the
holdback (a line counts only if delivered within the allowance after its
period ends) and stores its partial per-address totals under its batch id; a
retried batch rewrites the same folder.  A period closes at the end of a run
over the files that arrived, once lines delivered more than the allowance after
its end are among them, or when the stream ends.  Its events are then built
from the partials, zero-filled for idle workspaces and appended to the sink
only for ids it does not hold.  So every uuid is written once, across restarts
too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from meterline.operators.egress import classifier_for
from meterline.operators.events import format_billing_events
from meterline.operators.periods import Periods
from meterline.operators.usage import PERIOD_KEY, usage_totals, zero_fill_usage
from meterline.operators.workspaces import name_lengths
from meterline.plans.billing import BillingRules, metered_requests, usage_from_totals
from meterline.session import newest_time
from meterline.settings import MeteringSettings
from meterline.sources.access_logs import parse_access_logs
from meterline.sources.sinks import BILLING_SINK_SCHEMA, read_sink, write_billing_events
from meterline.streaming.landing import read_landing_stream
from meterline.streaming.usage_windows import SUMS_SCHEMA


PARTIALS_SCHEMA = StructType(SUMS_SCHEMA.fields + [StructField("newest_delivery", TimestampType())])
CLOSED_SCHEMA = StructType([StructField("event_start", StringType())])


@dataclass(frozen=True)
class StreamPaths:
    partials: str
    sink: str
    checkpoint: str


class StreamingBilling:
    def __init__(self, spark: SparkSession, workspaces: DataFrame, ip_ranges: DataFrame, periods: Periods,
                 settings: MeteringSettings, paths: StreamPaths):
        self.spark, self.workspaces, self.periods, self.settings, self.paths = spark, workspaces, periods, settings, paths
        self.lengths = name_lengths(workspaces)
        self.classifier = classifier_for(ip_ranges, settings.home_region)
        self.rules = BillingRules(holdback=settings.delay)

    def _partials(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.paths.partials)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _store_batch(self, lines: DataFrame, batch_id: int) -> None:
        logs = parse_access_logs(lines, keep=("delivered_at",))
        metered = metered_requests(logs, self.workspaces, self.periods, self.rules, self.lengths)
        totals = usage_totals(metered).withColumn(
            "newest_delivery", F.lit(None).cast("timestamp"))
        # One extra row per batch carries its newest delivery time: how far the
        # stream has got, which decides the periods that have closed.
        newest = lines.agg(F.max("delivered_at").alias("t"))
        marker = newest.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in totals.schema.fields
                                 if f.name != "newest_delivery"], F.col("t").alias("newest_delivery"))
        totals.unionByName(marker).write.mode("overwrite").parquet(f"{self.paths.partials}/batch_id={batch_id}")

    def emit_closed(self, final: bool = False) -> None:
        """Emit every closed period whose events are not yet marked as written in full."""
        partials = self._partials()
        if partials is None:
            if not final:
                return
            # Nothing was delivered, but idle workspaces are owed their zero events.
            partials = self.spark.createDataFrame([], PARTIALS_SCHEMA)
        newest = newest_time(partials, "newest_delivery")
        marks = f"{self.paths.partials}-closed"
        billed = {row["event_start"] for row in read_sink(self.spark, marks, CLOSED_SCHEMA).collect()}
        due = []
        for k, start in enumerate(self.periods.starts()):
            end = start + self.periods.length
            closed = final or (newest is not None and newest > end + self.settings.delay)
            if closed and start.isoformat() not in billed:
                due.append(k)
        if not due:
            return
        first, last = due[0], due[-1]
        span = Periods(self.periods.start(first), self.periods.length, last - first + 1)
        wanted = [self.periods.start(k) for k in due]
        rows = partials.where(F.col("workspace").isNotNull() & F.col("interval_start").isin(*wanted))
        totals = rows.groupBy(*PERIOD_KEY, "via_key", "remoteip").agg(
            F.sum("calls").alias("calls"), F.sum("bytes").alias("bytes"))

        def fill(calls: DataFrame) -> DataFrame:
            filled = zero_fill_usage(calls, self.workspaces, span, self.settings.bucket)
            return filled.where(F.col("interval_start").isin(*wanted))

        events = format_billing_events(usage_from_totals(totals, self.classifier, fill).usage)
        write_billing_events(events, self.paths.sink, span.start_days())
        # Marked only now: a write that stopped halfway is completed by the next run.
        done = [(start.isoformat(),) for start in wanted]
        self.spark.createDataFrame(done, CLOSED_SCHEMA).write.mode("append").parquet(marks)

    def run(self, landing: str, max_files_per_trigger: int = 1, finish: bool = True) -> None:
        """Bill every file now in ``landing``; with ``finish`` the stream ends and all periods close."""
        lines = read_landing_stream(self.spark, landing, max_files_per_trigger)
        query = (lines.writeStream.foreachBatch(lambda batch, batch_id: self._store_batch(batch, batch_id))
                 .option("checkpointLocation", self.paths.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        # Once per run, not per micro-batch: files of one day arrive in any order.
        self.emit_closed(final=finish)

    def events(self) -> DataFrame:
        return read_sink(self.spark, self.paths.sink, BILLING_SINK_SCHEMA).drop("event_date")
