"""Storage samples: GiB held per workspace at inventory snapshot times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators import checks_sql as _sql
from meterline.operators.events import format_storage_samples
from meterline.schemas import STORAGE_SAMPLE_SCHEMA
from meterline.operators.storage import (
    bucket_objects, latest_snapshot_time, snapshot_times, storage_by_workspace, storage_with_zeros,
)


def stored_bytes(inventory: DataFrame, workspaces: DataFrame, bucket: str, snapshots: list[datetime],
                 strict: bool = False, zero_fill: bool = True) -> DataFrame:
    """Bytes per (snapshot, workspace) for the given snapshots.

    Exact repeated inventory rows count once.  By default a key counts for
    every workspace name it starts with; ``strict`` wants the name plus ``/``.
    """
    objects = bucket_objects(inventory, bucket, snapshots)
    totals = storage_by_workspace(objects, workspaces, strict)
    return storage_with_zeros(totals, workspaces, snapshots) if zero_fill else totals


def storage_samples(inventory: DataFrame, workspaces: DataFrame, bucket: str, strict: bool = False,
                    snapshot: datetime | None = None) -> DataFrame:
    """One sample per workspace at the latest (or given) snapshot, 0.0 for empty workspaces."""
    when = snapshot or latest_snapshot_time(inventory)
    if when is None:
        return inventory.sparkSession.createDataFrame([], STORAGE_SAMPLE_SCHEMA)
    totals = stored_bytes(inventory, workspaces, bucket, [when], strict)
    return format_storage_samples(totals, F.col("snapshot_time"))


def held_storage_samples(inventory: DataFrame, workspaces: DataFrame, bucket: str) -> DataFrame:
    """Samples at the latest snapshot for workspaces holding at least one object."""
    when = latest_snapshot_time(inventory)
    totals = stored_bytes(inventory, workspaces, bucket, [when], zero_fill=False)
    return format_storage_samples(totals, F.col("snapshot_time"))


def storage_sample_series(inventory: DataFrame, workspaces: DataFrame, bucket: str,
                          snapshots: list[datetime] | None = None) -> DataFrame:
    """One sample per workspace for each snapshot (all of them by default)."""
    snapshots = snapshot_times(inventory) if snapshots is None else snapshots
    totals = stored_bytes(inventory, workspaces, bucket, snapshots)
    return format_storage_samples(totals, F.col("snapshot_time"))


def storage_growth(inventory: DataFrame, workspaces: DataFrame, bucket: str) -> DataFrame:
    """Stored bytes per workspace and snapshot, with the change since the previous snapshot."""
    totals = stored_bytes(inventory, workspaces, bucket, snapshot_times(inventory))
    previous = F.lag("bytes").over(Window.partitionBy("workspace").orderBy("snapshot_time"))
    return totals.select("workspace", "snapshot_time", "bytes", (F.col("bytes") - previous).alias("delta_bytes"))

_STORED_CTES = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE,
    "objects AS (SELECT DISTINCT * FROM object_inventory WHERE bucket = 'tenant-stores-prod' "
    "AND snapshot_time = (SELECT max(snapshot_time) FROM object_inventory))",
    "held AS (SELECT w.workspace, CAST(sum(coalesce(o.size, 0)) AS BIGINT) AS bytes "
    "FROM objects o JOIN workspaces w ON starts_with(o.key, w.workspace) GROUP BY ALL)")

# What storage_by_workspace returns, in DuckDB SQL.
STORAGE_BY_WORKSPACE_SQL = _STORED_CTES + (
    "SELECT workspace, bytes, round_even(CAST(bytes AS DOUBLE) / 1073741824, 6) AS gib FROM held")

_SAMPLE_UUID = _sql.uuid5_dns_sql("w.workspace || '-AWS-S3-STORAGE-' || s.t")

# What storage_samples returns, in DuckDB SQL.
STORAGE_SAMPLES_CTES = _STORED_CTES + (
    ", stamp AS (SELECT strftime(max(timezone('UTC', snapshot_time)), '%Y-%m-%dT%H:%M:%S+00:00') AS t "
    "FROM object_inventory)")
STORAGE_SAMPLES_SELECT = (
    f"SELECT {_SAMPLE_UUID} AS uuid, s.t AS sample_time, "
    "'AWS-S3-STORAGE' AS sku, CAST(NULL AS VARCHAR) AS user, w.workspace, "
    "round_even(CAST(coalesce(h.bytes, 0) AS DOUBLE) / 1073741824, 6) AS rate "
    "FROM workspaces w CROSS JOIN stamp s LEFT JOIN held h ON h.workspace = w.workspace")
STORAGE_SAMPLES_SQL = STORAGE_SAMPLES_CTES + " " + STORAGE_SAMPLES_SELECT
