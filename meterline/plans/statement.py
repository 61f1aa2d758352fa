"""The monthly statement: usage from the ledger and storage held over time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.timefmt import MICROS_PER_SECOND, micros
from meterline.plans.ledger import first_copies
from meterline.settings import SKU_API_CALLS, SKU_STORAGE, TRANSFER_SKUS, utc

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def billed_usage(ledger: DataFrame, month: datetime) -> DataFrame:
    """Quantities of the events that start in the month, per workspace and SKU, each event once."""
    own = F.col("sku").isin(SKU_API_CALLS, *TRANSFER_SKUS.values()) & F.col("event_start").startswith(f"{month:%Y-%m}-")
    return first_copies(ledger).where(own).groupBy("workspace", "sku").agg(F.sum("quantity").alias("quantity"))


def storage_hours(samples: DataFrame, month: datetime) -> DataFrame:
    """GiB-hours each workspace held in the month.

    A sample's rate holds until the workspace's next sample, the last one's until
    the month ends.  Time outside the month and before the first sample adds nothing.
    """
    end = (month + timedelta(days=31)).replace(day=1)
    at = F.unix_micros(F.to_timestamp("sample_time"))
    held = samples.select("workspace", "rate", at.alias("since")).distinct()
    following = F.lead("since").over(Window.partitionBy("workspace").orderBy("since"))
    until = F.least(F.coalesce(following, F.lit(micros(end))), F.lit(micros(end)))
    hours = F.greatest(until - F.greatest("since", F.lit(micros(month))), F.lit(0)) / MICROS_PER_HOUR
    return held.withColumn("hours", hours).groupBy("workspace").agg(F.sum(F.col("rate") * F.col("hours")).alias("quantity"))


def monthly_statement(ledger: DataFrame, samples: DataFrame, month: datetime) -> DataFrame:
    """One row per workspace and SKU: ``quantity`` used in the month that holds the instant ``month`` (UTC).

    ``samples`` are storage samples of any time; their SKU is in GiB-hours.
    Workspaces of the ledger that are no longer listed stay.
    """
    start = utc(month).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    held = storage_hours(samples, start).select("workspace", F.lit(SKU_STORAGE).alias("sku"), "quantity")
    return billed_usage(ledger, start).unionByName(held)
