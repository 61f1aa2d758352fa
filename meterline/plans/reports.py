"""Reports over billing events and storage samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.settings import SKU_API_CALLS, SKU_TRANSFER_INTERNET, SKU_TRANSFER_INTERREGION, SKU_TRANSFER_REGION


def workspace_usage_report(events: DataFrame, samples: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per workspace: calls, egress GiB by class over the events, and current storage GiB."""
    def total(sku: str) -> F.Column:
        return F.sum(F.when(F.col("sku") == sku, F.col("quantity")))

    sums = events.groupBy("workspace").agg(
        total(SKU_API_CALLS).alias("api_calls"), total(SKU_TRANSFER_REGION).alias("region_gib"),
        total(SKU_TRANSFER_INTERREGION).alias("interregion_gib"), total(SKU_TRANSFER_INTERNET).alias("internet_gib"))
    storage = samples.select("workspace", F.col("rate").alias("storage_gib"))
    joined = workspaces.select("workspace").join(sums, "workspace", "left").join(storage, "workspace", "left")
    return joined.select(
        "workspace",
        F.coalesce(F.col("api_calls"), F.lit(0.0)).cast("long").alias("api_calls"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("region_gib", "interregion_gib", "internet_gib")],
        F.coalesce(F.col("storage_gib"), F.lit(0.0)).alias("storage_gib"),
    )


def top_internet_egress_workspaces(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` workspaces with the most internet egress GiB; ties by workspace name.

    ``orderBy`` + ``limit`` is a distributed top-k: each task keeps its best
    ``k`` before one small merge.
    """
    sums = events.where(F.col("sku") == SKU_TRANSFER_INTERNET).groupBy("workspace").agg(
        F.sum("quantity").alias("internet_gib"))
    top = sums.orderBy(F.col("internet_gib").desc(), F.col("workspace").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("internet_gib").desc(), F.col("workspace").asc()))
    return top.select(rank.cast("int").alias("rank"), "workspace", "internet_gib")


def monthly_usage_rollup(events: DataFrame) -> DataFrame:
    """Events summed per workspace, UTC calendar month of ``event_start`` and SKU."""
    month = F.date_format(F.to_timestamp("event_start"), "yyyy-MM")
    return events.groupBy("workspace", month.alias("month"), "sku").agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("n_events"))


def approx_distinct_clients(metered: DataFrame) -> DataFrame:
    """Distinct client addresses per workspace and period, for monitoring.

    A sketch (HyperLogLog++) can be off by one on a group of a few addresses,
    which is more than 5% there, so the count is exact instead: distinct
    (workspace, period, address) rows, combined map-side, then counted per
    group.  It shuffles like the billing aggregate by address, no more.
    """
    rows = metered.where(F.col("by_key") & F.col("remoteip").isNotNull() & (F.col("remoteip") != "-"))
    distinct = rows.select("workspace", "interval_start", "remoteip").distinct()
    return distinct.groupBy("workspace", "interval_start").agg(F.count("*").cast("double").alias("approx_clients"))
