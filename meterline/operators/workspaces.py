"""Workspaces: which access points are workspace stores, and their names."""

from __future__ import annotations

import string
import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators import checks_sql as _sql
from meterline.session import broadcast_if_small


def read_access_points(pages: DataFrame) -> DataFrame:
    """One row per access point over every page of the listing; empty pages add nothing."""
    return pages.select("page_id", F.explode("access_points").alias("ap")).select(
        "page_id",
        F.col("ap.bucket").alias("bucket"),
        F.col("ap.name").alias("name"),
        F.col("ap.network_origin").alias("network_origin"),
        F.col("ap.access_point_arn").alias("access_point_arn"),
        F.col("ap.alias").alias("alias"),
    )


def _ascii_lower(col):
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def filter_workspace_stores(access_points: DataFrame, bucket: str, name_prefix: str) -> DataFrame:
    """Access points on ``bucket`` (exact) whose name starts with ``name_prefix`` in any ASCII case."""
    head = F.substring(F.col("name"), 1, len(name_prefix))
    return access_points.where(
        (F.col("bucket") == bucket) & F.col("name").isNotNull()
        & (_ascii_lower(head) == name_prefix.lower())
        & (F.length("name") >= len(name_prefix))
    ).select("bucket", "name", "network_origin", "access_point_arn")


def workspace_name(name, prefix_length: int, strict: bool = False):
    """The workspace (key prefix) named by an access point.

    The name loses its prefix; then every ``-s3`` is removed, or with
    ``strict`` only one ``-s3`` at the very end.  Case is kept.
    """
    rest = F.substring(name, prefix_length + 1, 1 << 30)
    if strict:
        return F.when(rest.endswith("-s3"), F.substring(rest, F.lit(1), F.length(rest) - 3)).otherwise(rest)
    return F.replace(rest, F.lit("-s3"), F.lit(""))


def workspace_names(access_points: DataFrame, bucket: str, name_prefix: str, strict: bool = False) -> DataFrame:
    """``(name, bucket, workspace)`` for every workspace-store access point."""
    stores = filter_workspace_stores(access_points, bucket, name_prefix)
    return stores.select("name", "bucket", workspace_name(F.col("name"), len(name_prefix), strict).alias("workspace"))


def workspace_set(access_points: DataFrame, bucket: str, name_prefix: str, strict: bool = False) -> DataFrame:
    """The distinct workspaces W; several access points may name one workspace."""
    return workspace_names(access_points, bucket, name_prefix, strict).select("workspace").distinct()


# What a broadcast row takes besides its text.
ROW_BYTES = 32

# Size in bytes and name lengths of each workspace frame, found with one small aggregate.
_FACTS: "weakref.WeakKeyDictionary[DataFrame, tuple[int, list[int]]]" = weakref.WeakKeyDictionary()


def _facts(workspaces: DataFrame) -> tuple[int, list[int]]:
    facts = _FACTS.get(workspaces)
    if facts is None:
        size = F.sum(F.octet_length("workspace") + ROW_BYTES)
        row = workspaces.agg(F.coalesce(size, F.lit(0)).alias("size"), F.collect_set(F.length("workspace")).alias("lengths")).first()
        facts = (row["size"], sorted(row["lengths"]))
        _FACTS[workspaces] = facts
    return facts


def name_lengths(workspaces: DataFrame) -> list[int]:
    """Distinct workspace name lengths, for prefix-candidate joins.

    Bounded by the longest possible access point name, so it is a short list.
    """
    return _facts(workspaces)[1]


def workspace_lookup(workspaces: DataFrame) -> DataFrame:
    """W prepared as the build side of equi-joins on a workspace candidate.

    Broadcast when its size is within the broadcast limit, else left to a shuffle join.
    """
    lookup = workspaces.select("workspace")
    return broadcast_if_small(lookup, _facts(workspaces)[0])


def storage_targets(access_points: DataFrame, bucket: str, name_prefix: str) -> DataFrame:
    """One storage sampling target per workspace-store access point."""
    stores = filter_workspace_stores(access_points, bucket, name_prefix)
    return stores.select(
        workspace_name(F.col("name"), len(name_prefix)).alias("workspace"),
        F.col("bucket").alias("bucket_name"),
        F.col("name").alias("access_point_name"),
    )


def colliding_workspace_names(access_points: DataFrame, bucket: str, name_prefix: str) -> DataFrame:
    """Workspaces named by two or more access points, with those names in code-point order."""
    named = workspace_names(access_points, bucket, name_prefix)
    return (named.groupBy("workspace")
            .agg(F.count("*").alias("n_access_points"), F.sort_array(F.collect_list("name")).alias("access_point_names"))
            .where(F.col("n_access_points") >= 2))

# What workspace_names returns, in DuckDB SQL.
WORKSPACE_NAMES_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE) + "SELECT name, bucket, workspace FROM stores"
