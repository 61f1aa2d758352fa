"""Storage held per workspace from object inventory snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.attribution import attribute_objects
from meterline.operators.workspaces import name_lengths
from meterline.session import collect_times, newest_time


def read_object_inventory(inventory: DataFrame) -> DataFrame:
    """One row per object per snapshot; exact repeated rows collapse (keys kept as given)."""
    return inventory.dropDuplicates(["snapshot_time", "bucket", "key"]).select(
        "snapshot_time", "bucket", "key", "size", "last_modified", "storage_class")


def snapshot_times(inventory: DataFrame) -> list[datetime]:
    """The distinct snapshot instants, oldest first (one per inventory run, a short list)."""
    return sorted(collect_times(inventory.select("snapshot_time").distinct(), "snapshot_time"))


def latest_snapshot_time(inventory: DataFrame) -> datetime | None:
    """The newest snapshot instant, or None for an empty inventory."""
    return newest_time(inventory, "snapshot_time")


def bucket_objects(inventory: DataFrame, bucket: str, snapshots: list[datetime] | None = None) -> DataFrame:
    """Distinct objects ``(snapshot_time, key, size)`` of one bucket, for the given snapshots."""
    rows = inventory.where(F.col("bucket") == bucket)
    if snapshots is not None:
        rows = rows.where(F.col("snapshot_time").isin(*snapshots))
    return rows.select("snapshot_time", "key", "size").dropDuplicates(["snapshot_time", "key"])


def storage_by_workspace(objects: DataFrame, workspaces: DataFrame, strict: bool = False,
                         lengths: list[int] | None = None) -> DataFrame:
    """Bytes per (snapshot, workspace) holding at least one object; null sizes count 0."""
    lengths = name_lengths(workspaces) if lengths is None else lengths
    credited = attribute_objects(objects, workspaces, lengths, strict)
    return credited.groupBy("snapshot_time", "workspace").agg(
        F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("bytes"))


def storage_with_zeros(totals: DataFrame, workspaces: DataFrame, snapshots: list[datetime]) -> DataFrame:
    """Bytes for every (snapshot, workspace), zero for workspaces holding nothing."""
    if snapshots:
        stamp = F.explode(F.array(*[F.lit(s) for s in snapshots]))
    else:
        stamp = F.explode(F.array().cast("array<timestamp>"))
    zeros = workspaces.select(stamp.alias("snapshot_time"), "workspace", F.lit(0).cast("long").alias("bytes"))
    return totals.unionByName(zeros).groupBy("snapshot_time", "workspace").agg(
        F.sum("bytes").cast("long").alias("bytes"))


def inventory_changes(inventory: DataFrame) -> DataFrame:
    """What each snapshot changed against the one before it; the first one adds all its objects.

    Every row speaks for its object twice: as new in its own snapshot and as old in
    the next.  One aggregation brings both together, so exact repeated rows count
    once and a snapshot is never joined as a whole.  Applied in order, the changes
    give each snapshot's objects and sizes.
    """
    times = F.array(*[F.lit(when) for when in snapshot_times(inventory)]).cast("array<timestamp>")
    # array_position counts from one and get from zero, so this is the next snapshot.
    following = F.get(times, F.array_position(times, F.col("snapshot_time")).cast("int"))
    listing = F.struct("size", "e_tag", "last_modified", "storage_class")
    seen = F.explode(F.array(F.struct(F.col("snapshot_time").alias("at"), F.lit(True).alias("is_new")),
                             F.struct(following.alias("at"), F.lit(False).alias("is_new"))))
    states = inventory.select("bucket", "key", listing.alias("listing"), seen.alias("seen")).where("seen.at is not null")
    objects = states.groupBy(F.col("seen.at").alias("snapshot_time"), "bucket", "key").agg(
        F.max(F.when(F.col("seen.is_new"), F.col("listing"))).alias("new"),
        F.max(F.when(~F.col("seen.is_new"), F.col("listing"))).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return objects.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "snapshot_time", "bucket", "key", change.alias("change"), F.col("old.size").alias("old_size"),
        F.col("new.size").alias("new_size"))


# What inventory_changes returns, in DuckDB SQL.
INVENTORY_CHANGES_SQL = """
WITH objects AS (SELECT DISTINCT * FROM object_inventory),
steps AS (SELECT t AS newer, lag(t) OVER (ORDER BY t) AS older FROM (SELECT DISTINCT snapshot_time AS t FROM objects)),
new AS (SELECT s.newer AS at, o.* FROM objects o JOIN steps s ON o.snapshot_time = s.newer),
old AS (SELECT s.newer AS at, o.* FROM objects o JOIN steps s ON o.snapshot_time = s.older)
SELECT coalesce(new.at, old.at) AS snapshot_time, coalesce(new.bucket, old.bucket) AS bucket,
       coalesce(new.key, old.key) AS key,
       CASE WHEN old.at IS NULL THEN 'added' WHEN new.at IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.size AS old_size, new.size AS new_size
FROM new FULL JOIN old ON new.at = old.at AND new.bucket = old.bucket AND new.key = old.key
WHERE old.at IS NULL OR new.at IS NULL OR old.size IS DISTINCT FROM new.size OR old.e_tag IS DISTINCT FROM new.e_tag
   OR old.last_modified IS DISTINCT FROM new.last_modified OR old.storage_class IS DISTINCT FROM new.storage_class"""
