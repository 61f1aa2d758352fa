"""Shaping usage into billing events and storage totals into storage samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.ids import event_id
from meterline.functions.timefmt import iso_utc
from meterline.functions.units import bytes_to_gib
from meterline.schemas import BILLING_EVENT_COLUMNS, STORAGE_SAMPLE_COLUMNS
from meterline.settings import SKU_STORAGE

def _no_user() -> Column:
    return F.lit(None).cast("string")


def format_billing_events(usage: DataFrame) -> DataFrame:
    """One billing event per ``(workspace, period, sku, quantity)`` row.

    The id depends on workspace, SKU and period start only, so a rerun of a
    period gives the same ids whatever the quantities.
    """
    start = iso_utc(F.col("interval_start"))
    shaped = usage.select(
        event_id(F.col("workspace"), F.col("sku"), start).alias("uuid"),
        start.alias("event_start"),
        iso_utc(F.col("interval_end")).alias("event_end"),
        F.col("sku"),
        _no_user().alias("user"),
        F.col("workspace"),
        F.col("quantity").cast("double").alias("quantity"),
    )
    return shaped.select(*BILLING_EVENT_COLUMNS)


def format_storage_samples(totals: DataFrame, sample_time: Column) -> DataFrame:
    """One storage sample per ``(workspace, bytes)`` row at ``sample_time``, rate in GiB."""
    when = iso_utc(sample_time)
    shaped = totals.select(
        event_id(F.col("workspace"), F.lit(SKU_STORAGE), when).alias("uuid"),
        when.alias("sample_time"),
        F.lit(SKU_STORAGE).alias("sku"),
        _no_user().alias("user"),
        F.col("workspace"),
        bytes_to_gib(F.col("bytes")).alias("rate"),
    )
    return shaped.select(*STORAGE_SAMPLE_COLUMNS)
