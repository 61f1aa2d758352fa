"""Metering cycles: one run against one snapshot of the workspace list, and catch-up."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.periods import Periods, billing_grid, billing_periods
from meterline.operators.storage import latest_snapshot_time
from meterline.operators.workspaces import read_access_points, workspace_set
from meterline.plans.billing import access_billing_events
from meterline.plans.ledger import pending_periods
from meterline.plans.storage import storage_samples
from meterline.schemas import BILLING_EVENT_COLUMNS, LEDGER_SCHEMA
from meterline.session import collect_times, fresh_dir, shared_dir
from meterline.settings import MeteringSettings, utc
from meterline.sources.sinks import write_billing_events, write_storage_samples


def backfill_periods(settings: MeteringSettings) -> Periods:
    """The periods of one run: from ``as_of`` minus the backfill, closed before the delay."""
    since = utc(settings.as_of) - settings.backfill_periods * settings.period
    return billing_periods(since, settings.as_of, settings.period, settings.delay)


def cycle_workspaces(pages: DataFrame, settings: MeteringSettings) -> DataFrame:
    """The workspace list of one cycle, checkpointed so both outputs use the same snapshot."""
    shared_dir(pages.sparkSession)
    return workspace_set(read_access_points(pages), settings.bucket, settings.name_prefix).checkpoint()


def metering_cycle(lines: DataFrame, pages: DataFrame, ip_ranges: DataFrame, inventory: DataFrame,
                   settings: MeteringSettings, billing_sink: str, sample_sink: str) -> DataFrame:
    """Bill the backfill periods and sample storage, writing each to its own sink.

    Both sinks append only new ids, so a failed run can simply be repeated.
    Returns both outputs as one record-tagged frame read back from the sinks.
    """
    workspaces = cycle_workspaces(pages, settings)
    periods = backfill_periods(settings)
    events = access_billing_events(lines, workspaces, ip_ranges, periods, settings)
    snapshot = latest_snapshot_time(inventory)
    samples = storage_samples(inventory, workspaces, settings.bucket, snapshot=snapshot)
    return write_outputs(events, samples, periods, snapshot, billing_sink, sample_sink)


def write_outputs(events: DataFrame, samples: DataFrame, periods: Periods, snapshot: datetime | None, billing_sink: str,
                  sample_sink: str) -> DataFrame:
    """Write a run's events and samples to their sinks; returns both, read back, as one record-tagged frame."""
    billed = write_billing_events(events, billing_sink, periods.start_days())
    sampled = write_storage_samples(samples, sample_sink, [snapshot.date()] if snapshot else [])
    starts = [s.isoformat() for s in periods.starts()]
    event_rows = billed.where(F.col("event_start").isin(*starts)).select(
        F.lit("event").alias("record"), "uuid", "workspace", "sku", F.col("event_start").alias("start_time"),
        F.col("event_end").alias("end_time"), "quantity")
    sample_rows = sampled.select(
        F.lit("sample").alias("record"), "uuid", "workspace", "sku", F.col("sample_time").alias("start_time"),
        F.lit(None).cast("string").alias("end_time"), F.col("rate").alias("quantity"))
    return event_rows.unionByName(sample_rows)


def catch_up_backfill(lines: DataFrame, pages: DataFrame, ip_ranges: DataFrame, ledger: DataFrame,
                      settings: MeteringSettings, first_as_of: datetime, cycles: int,
                      every: timedelta = timedelta(days=1)) -> DataFrame:
    """Run daily cycles from ``first_as_of``; each bills every closed pending period once.

    Pending work is read from the ledger table each cycle (the ledger given,
    plus what earlier cycles appended), so a stopped run resumes where the
    ledger ends.  Returns the appended rows with ``billed_as_of``.
    """
    spark = lines.sparkSession
    ledger_path = fresh_dir(spark, "ledger")
    ledger.select(*LEDGER_SCHEMA.fieldNames()).write.parquet(ledger_path)
    workspaces = cycle_workspaces(pages, settings)
    appended_path = fresh_dir(spark, "appended")
    for k in range(cycles):
        as_of = utc(first_as_of) + k * every
        periods = billing_periods(settings.since, as_of, settings.period, settings.delay)
        current = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        pending = pending_periods(billing_grid(workspaces, periods, settings.bucket), current)
        pending_starts = sorted(collect_times(pending.select("interval_start").distinct(), "interval_start"))
        if not pending_starts:
            continue
        # Bill only the span of pending periods, so only their day folders are read.
        first = pending_starts[0]
        span = Periods(first, periods.length, int((periods.end - first) / periods.length))
        events = access_billing_events(lines, workspaces, ip_ranges, span, settings)
        keyed = events.withColumn("interval_start", F.to_timestamp("event_start"))
        due = keyed.join(pending.select("workspace", "interval_start"), ["workspace", "interval_start"], "left_semi")
        batch = due.select(*BILLING_EVENT_COLUMNS).withColumn("written_at", F.lit(as_of)).checkpoint()
        batch.write.mode("append").parquet(ledger_path)
        batch.withColumn("billed_as_of", F.lit(as_of)).drop("written_at").write.mode("append").parquet(appended_path)
    return spark.read.parquet(appended_path) if _exists(spark, appended_path) else spark.createDataFrame(
        [], "uuid string, event_start string, event_end string, sku string, user string, workspace string, "
            "quantity double, billed_as_of timestamp")


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
