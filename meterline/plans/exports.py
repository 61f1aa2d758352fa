"""Metering a deployment straight from its exported files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.billing import METERED_LOG_COLUMNS, billing_events_from_logs
from meterline.plans.cycle import backfill_periods, cycle_workspaces, write_outputs
from meterline.plans.storage import storage_samples
from meterline.settings import MeteringSettings, utc
from meterline.sources.access_logs import store_log_lines
from meterline.sources.log_folders import read_access_point_pages, read_log_folders, read_object_pages


@dataclass(frozen=True)
class ExportPaths:
    """Where the exports lie: text logs in ``yyyy/MM/dd`` folders, and the JSON pages of both listings."""

    logs: str
    access_points: str
    objects: str


@dataclass(frozen=True)
class OutputPaths:
    """Where a run writes: parsed lines with the rejected ones apart, events and samples."""

    lines: str
    events: str
    samples: str


def meter_from_exports(spark: SparkSession, exports: ExportPaths, ip_ranges: DataFrame, settings: MeteringSettings,
                       outputs: OutputPaths) -> DataFrame:
    """Bill the backfill periods and sample storage as of ``settings.as_of``, from exported files alone.

    Only the day folders that the periods need are read, and each line is parsed
    once.  ``outputs.lines`` must be new; the sinks take only ids they lack.
    Returns events and samples as :func:`meterline.plans.cycle.metering_cycle` does.
    """
    periods, as_of = backfill_periods(settings), utc(settings.as_of)
    workspaces = cycle_workspaces(read_access_point_pages(spark, exports.access_points), settings)
    lines = read_log_folders(spark, exports.logs, periods.first, periods.end)
    records, _ = store_log_lines(lines, outputs.lines, METERED_LOG_COLUMNS)
    events = billing_events_from_logs(records, workspaces, ip_ranges, periods, settings)
    objects = read_object_pages(spark, exports.objects).select(
        F.lit(as_of).alias("snapshot_time"), F.lit(settings.bucket).alias("bucket"), "key", "size")
    samples = storage_samples(objects, workspaces, settings.bucket, snapshot=as_of)
    return write_outputs(events, samples, periods, as_of, outputs.events, outputs.samples)
