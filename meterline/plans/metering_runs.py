"""Metering runs whose halves, billing and storage sampling, succeed or fail on their own.

Each half writes to its own table of attempts.  What is left to do follows from
these tables: periods that no successful attempt billed, and samples not written
yet.  So a half that failed is repeated alone, and a run that never succeeded is
made up for by the next one.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.periods import Periods, billing_periods
from meterline.plans.billing import access_billing_events
from meterline.plans.cycle import cycle_workspaces
from meterline.plans.storage import storage_samples
from meterline.schemas import BILLING_EVENT_SCHEMA, STORAGE_SAMPLE_SCHEMA
from meterline.settings import MeteringSettings, utc
from meterline.sources.attempts import is_done, read_done, write_attempt

log = logging.getLogger(__name__)


class MeteringRuns:
    """Runs over tables that keep growing; ``events`` and ``samples`` are the folders of the two outputs."""

    def __init__(self, lines: DataFrame, pages: DataFrame, ip_ranges: DataFrame, inventory: DataFrame,
                 settings: MeteringSettings, events: str, samples: str):
        self.spark = lines.sparkSession
        self.lines, self.ip_ranges, self.inventory, self.settings = lines, ip_ranges, inventory, settings
        self.events, self.samples = events, samples
        self.workspaces = cycle_workspaces(pages, settings)

    def billing_rows(self, now: datetime) -> DataFrame:
        """Events of all closed periods not billed yet, from the lines delivered by ``now``."""
        s = self.settings
        periods = billing_periods(s.since, now, s.period, s.delay)
        written = read_done(self.spark, self.events, BILLING_EVENT_SCHEMA).select("event_start").distinct()
        billed = {row["event_start"] for row in written.collect()}
        due = [start for start in periods.starts() if start.isoformat() not in billed]
        if not due:
            return self.spark.createDataFrame([], BILLING_EVENT_SCHEMA)
        # One stretch of periods, so that only its day folders are read.
        span = Periods(due[0], periods.length, int((due[-1] - due[0]) / periods.length) + 1)
        delivered = self.lines.where(F.col("delivered_at") <= F.lit(utc(now)))
        events = access_billing_events(delivered, self.workspaces, self.ip_ranges, span, s)
        return events.where(F.col("event_start").isin(*[start.isoformat() for start in due]))

    def sample_rows(self, now: datetime) -> DataFrame:
        """Samples of the newest snapshot taken by ``now`` that are not written yet."""
        taken = self.inventory.where(F.col("snapshot_time") <= F.lit(utc(now)))
        samples = storage_samples(taken, self.workspaces, self.settings.bucket)
        written = read_done(self.spark, self.samples, STORAGE_SAMPLE_SCHEMA).select("uuid")
        return samples.join(written, "uuid", "left_anti").select(*STORAGE_SAMPLE_SCHEMA.fieldNames())

    def attempt(self, run_at: datetime, now: datetime) -> list[str]:
        """Attempt each half of the run due at ``run_at`` that has not succeeded; returns the halves that failed.

        ``now`` is the time of the attempt.  An error in one half is recorded with
        its attempt and logged, and the other half still runs.
        """
        task, failed = utc(run_at).isoformat(), []
        for half, path, make_rows in (("billing", self.events, self.billing_rows), ("sampling", self.samples, self.sample_rows)):
            if is_done(self.spark, path, task):
                continue
            try:
                write_attempt(self.spark, path, task, now, lambda: make_rows(now))
            except Exception:
                log.exception("%s of the run at %s failed", half, task)
                failed.append(half)
        return failed

    def records(self) -> DataFrame:
        """All events and samples written, tagged by ``record``; ``run_at`` is the time of the attempt that wrote them."""
        events = read_done(self.spark, self.events, BILLING_EVENT_SCHEMA).select(
            F.lit("event").alias("record"), "uuid", "workspace", "sku", F.col("event_start").alias("start_time"),
            F.col("event_end").alias("end_time"), "quantity", F.col("at").alias("run_at"))
        samples = read_done(self.spark, self.samples, STORAGE_SAMPLE_SCHEMA).select(
            F.lit("sample").alias("record"), "uuid", "workspace", "sku", F.col("sample_time").alias("start_time"),
            F.lit(None).cast("string").alias("end_time"), F.col("rate").alias("quantity"), F.col("at").alias("run_at"))
        return events.unionByName(samples)
