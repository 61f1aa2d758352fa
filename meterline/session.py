"""Session helpers: UTC time, scratch folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Largest side of a join that operators broadcast; above it they shuffle.
BROADCAST_BYTES = 64 * 1024 * 1024

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """All timestamps are UTC instants; render and parse them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh temporary folder of its own.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="meterline-")
        spark.conf.set(CHECKPOINT_DIR_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, size: int, max_size: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of a side whose measured ``size`` in bytes is within the limit.

    A larger side is left to a shuffle join, which adaptive execution can still
    split where a key is frequent.
    """
    return F.broadcast(df) if size <= max_size else df


def collect_times(df: DataFrame, column: str) -> list[datetime]:
    """The values of a timestamp column, null left out, as aware UTC datetimes.

    Spark hands timestamps over as naive times in the zone of the driver's
    machine; microseconds since the epoch are the same everywhere.
    """
    rows = df.select(F.unix_micros(column).alias("t")).where("t is not null").collect()
    return [EPOCH + timedelta(microseconds=row["t"]) for row in rows]


def newest_time(df: DataFrame, column: str) -> datetime | None:
    """The latest value of a timestamp column as an aware UTC datetime, or None."""
    return next(iter(collect_times(df.agg(F.max(column).alias("newest")), "newest")), None)
