"""The billing ledger: what was written, what is pending, and safe re-writes.

The ledger is the sink of billing events plus ``written_at``.  Every billed
(workspace, period) has a call event, so the ledger itself records what has
been billed; pending work is derived from it, never from a clock cursor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.timefmt import iso_utc
from meterline.schemas import BILLING_EVENT_COLUMNS, LEDGER_SCHEMA
from meterline.settings import SKU_API_CALLS, utc
from meterline.sources.sinks import read_sink

LEDGER_COLUMNS = BILLING_EVENT_COLUMNS + ["written_at"]


# Copies of one uuid in the order they were written; ties are settled by what they say.
WRITTEN_ORDER = ("written_at", "quantity", "workspace", "sku", "event_start")


def first_copies(ledger: DataFrame) -> DataFrame:
    """One row per uuid: the earliest written copy; on a tie the smallest quantity, workspace, SKU and start, in turn.

    The grouped ``min_by`` combines copies before the shuffle, which gets one row per uuid and task.
    """
    best = F.min_by(F.struct(*LEDGER_COLUMNS), F.struct(*WRITTEN_ORDER))
    return ledger.groupBy("uuid").agg(best.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS])


def pending_periods(grid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Grid rows with no call event in the ledger for that workspace and period start."""
    billed = ledger.where(F.col("sku") == SKU_API_CALLS).select(
        "workspace", F.col("event_start").alias("__start")).distinct()
    keyed = grid.withColumn("__start", iso_utc(F.col("interval_start")))
    return keyed.join(billed, ["workspace", "__start"], "left_anti").select(
        "workspace", "interval_start", "interval_end")


def new_events(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events whose uuid the ledger does not hold yet: what a rerun appends."""
    return events.dropDuplicates(["uuid"]).join(ledger.select("uuid"), "uuid", "left_anti").select(
        *BILLING_EVENT_COLUMNS)


def append_new_events(events: DataFrame, ledger: DataFrame, additions: str, written_at: datetime) -> DataFrame:
    """Append the events that neither ``ledger`` nor its ``additions`` hold; returns all additions.

    ``additions`` is the folder where runs add rows to the ledger, so the ledger
    itself is never rewritten.  Running again appends nothing.
    """
    spark = events.sparkSession
    known = ledger.select("uuid").union(read_sink(spark, additions, LEDGER_SCHEMA).select("uuid"))
    fresh = new_events(events, known).withColumn("written_at", F.lit(utc(written_at)))
    fresh.write.mode("append").parquet(additions)
    return read_sink(spark, additions, LEDGER_SCHEMA)


def store_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write a changed ledger to the new folder ``path`` and return it as stored.

    The former ledger stays as it is, so readers move over when the write is done.
    """
    ledger.write.parquet(path)
    return read_sink(ledger.sparkSession, path, LEDGER_SCHEMA)


def merge_billing_events(ledger: DataFrame, events: DataFrame, written_at: datetime) -> DataFrame:
    """The ledger upserted with ``events`` by uuid: existing rows win, new ones are added."""
    kept = first_copies(ledger)
    added = new_events(events, ledger).withColumn("written_at", F.lit(utc(written_at)))
    return kept.unionByName(added)


def restate_periods(ledger: DataFrame, restated_events: DataFrame, period_starts: list[datetime],
                    written_at: datetime) -> DataFrame:
    """Replace the ledger rows of the given periods with recomputed events.

    Rows of other periods are kept exactly as they are, repeats included.
    """
    starts = [utc(s).isoformat() for s in period_starts]
    untouched = ledger.where(~F.col("event_start").isin(*starts)).select(*LEDGER_COLUMNS)
    fresh = restated_events.where(F.col("event_start").isin(*starts)).withColumn(
        "written_at", F.lit(utc(written_at)))
    return untouched.unionByName(fresh.select(*LEDGER_COLUMNS))


def ledger_drift(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Ledger ids whose first written quantity differs from a recomputation, or has none."""
    first = first_copies(ledger)
    fresh = events.select("uuid", F.col("quantity").alias("recomputed_quantity")).dropDuplicates(["uuid"])
    joined = first.join(fresh, "uuid", "left")
    return joined.where(
        F.col("recomputed_quantity").isNull() | (F.col("recomputed_quantity") != F.col("quantity"))
    ).select("uuid", "workspace", "sku", "event_start", F.col("quantity").alias("ledger_quantity"),
             "recomputed_quantity")


def replay_conflicts(ledger: DataFrame) -> DataFrame:
    """Ids written more than once with different quantities, with first and last quantity.

    Workspace, SKU and start come from the first written copy.
    """
    copies = ledger.groupBy("uuid").agg(
        F.min(F.struct(*WRITTEN_ORDER)).alias("first"), F.max(F.struct("written_at", "quantity")).alias("last"), F.count("*").alias("n_copies"),
        F.min("quantity").alias("low"), F.max("quantity").alias("high"))
    return copies.where("low != high").select(
        "uuid", "first.workspace", "first.sku", "first.event_start", "n_copies",
        F.col("first.quantity").alias("first_quantity"), F.col("last.quantity").alias("last_quantity"))
