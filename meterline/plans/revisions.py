"""Daily usage totals that grow by one log folder a night.

Late lines lie in the folder of their delivery day, so a folder adds usage to days
that were metered before.  Each folder's changes are stored with the totals they
lead to, and the next folder builds on them.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.operators.attribution import credit_requests
from meterline.operators.egress import classifier_for
from meterline.operators.usage import call_weight
from meterline.operators.workspaces import name_lengths
from meterline.session import shared_dir
from meterline.settings import SKU_API_CALLS, TRANSFER_SKUS
from meterline.sources.access_logs import parse_access_logs
from meterline.sources.attempts import read_done, read_outcomes, write_attempt

USAGE_KEY = ["workspace", "usage_date", "sku"]
REVISION_SCHEMA = (
    StructType().add("workspace", "string").add("usage_date", "date").add("sku", "string")
    .add("added", "long").add("total", "long").add("revised", "boolean"))


def usage_by_folder(lines: DataFrame, workspaces: DataFrame, ip_ranges: DataFrame, home_region: str) -> DataFrame:
    """Calls and bytes sent (``added``) per log folder, workspace, UTC day of the request and SKU."""
    logs = parse_access_logs(lines).where("request_ts is not null").select(
        "log_date", F.to_date("request_ts").alias("usage_date"), "key", "request_uri", "remoteip", "bytessent")
    credited = credit_requests(logs, workspaces, name_lengths(workspaces))
    # Only requests for a workspace's own keys are billed for transfer, by their client.
    sums = credited.groupBy("log_date", "workspace", "usage_date", F.when(F.col("by_key"), F.col("remoteip")).alias("client")).agg(
        F.sum(call_weight(strict=False)).alias("calls"), F.coalesce(F.sum("bytessent"), F.lit(0)).alias("bytes"))
    classified = classifier_for(ip_ranges, home_region).classify(sums, "client")
    transfer_sku = F.create_map(*[F.lit(text) for pair in TRANSFER_SKUS.items() for text in pair])[F.col("egress_class")]
    calls = F.struct(F.lit(SKU_API_CALLS).alias("sku"), F.col("calls").alias("added"))
    transfer = F.struct(transfer_sku.alias("sku"), F.col("bytes").alias("added"))
    counted = F.when(F.col("egress_class").isNull(), F.array(calls)).otherwise(F.array(calls, transfer))
    return classified.select("log_date", "workspace", "usage_date", F.inline(counted)).groupBy("log_date", *USAGE_KEY).agg(
        F.sum("added").alias("added"))


def add_folder(added: DataFrame, log_date: date, oldest: date | None, path: str) -> None:
    """Store what a folder adds and the totals that follow; no usage day in ``added`` is before ``oldest``."""

    def changes() -> DataFrame:
        # Files of earlier folders that hold only older days are skipped.
        stored = read_done(added.sparkSession, path, REVISION_SCHEMA).where(F.col("usage_date") >= F.lit(oldest))
        # Nothing is ever taken off, so the largest total is the latest.
        before = stored.groupBy(*USAGE_KEY).agg(F.max("total").alias("before"))
        return added.join(before, USAGE_KEY, "left").select(
            *USAGE_KEY, "added", (F.col("added") + F.coalesce("before", F.lit(0))).alias("total"),
            F.col("before").isNotNull().alias("revised"))

    at = datetime(log_date.year, log_date.month, log_date.day, tzinfo=timezone.utc)
    write_attempt(added.sparkSession, path, log_date.isoformat(), at, changes)


def add_new_folders(lines: DataFrame, workspaces: DataFrame, ip_ranges: DataFrame, home_region: str, path: str) -> list[date]:
    """Add every log folder that the totals at ``path`` do not hold, one after another in date order.

    Normally that is last night's folder.  After a pause the missing folders are
    parsed together, each line once.  Folders added before are not read, so running
    again changes nothing.  A folder older than the newest one added is refused.
    Lines without a dated folder are left out.  Returns the folders added.
    """
    spark = lines.sparkSession
    known = [row["task"] for row in read_outcomes(spark, path).where("error is null").collect()]
    folders = lines.select("log_day", F.try_to_date("log_day", "yyyy/MM/dd").alias("log_date")).distinct().collect()
    new = {row["log_day"]: row["log_date"] for row in folders if row["log_date"] and row["log_date"].isoformat() not in known}
    if known and new and min(new.values()).isoformat() < max(known):
        raise ValueError(f"the folder of {max(known)} was added already, so that of {min(new.values())} comes too late")
    shared_dir(spark)
    usage = usage_by_folder(lines.where(F.col("log_day").isin(*new)), workspaces, ip_ranges, home_region).checkpoint()
    oldest = dict(usage.groupBy("log_date").agg(F.min("usage_date")).collect())
    for day in sorted(set(new.values())):
        add_folder(usage.where(F.col("log_date") == F.lit(day)).drop("log_date"), day, oldest.get(day), path)
    return sorted(set(new.values()))


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """What each folder added, the totals it led to, and whether it revised a day metered before."""
    changes = read_done(spark, path, REVISION_SCHEMA)
    return changes.select(F.to_date("task").alias("log_date"), "workspace", "usage_date", "sku", "added", "total", "revised")
