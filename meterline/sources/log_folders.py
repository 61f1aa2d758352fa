"""Delivered access logs and exported listings as the tables that metering reads.

Log files are text, filed under ``yyyy/MM/dd`` by delivery date, and their names
hold the delivery time as ``yyyy-MM-dd-HH-mm-ss``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.schemas import LOG_LINE_SCHEMA
from meterline.session import use_utc
from meterline.settings import utc

ACCESS_POINT_PAGE_SCHEMA = (
    "NextToken string, AccessPointList array<struct<Name:string,NetworkOrigin:string,Bucket:string,"
    "AccessPointArn:string,Alias:string>>"
)


def read_log_folders(spark: SparkSession, root: str, first_day: datetime, last_day: datetime) -> DataFrame:
    """The lines of the log files under ``root`` from one day folder to another, both included.

    Only those folders are listed; a day without a folder has no lines.  A file
    is read by one task, which numbers its lines; a CR or an LF ends a line.
    Returns ``file_name``, ``log_day``, ``delivered_at`` (null if the name holds
    no time), ``line_no`` and ``line``.
    """
    use_utc(spark)
    first, last = utc(first_day).date(), utc(last_day).date()
    days = [(first + timedelta(days=n)).strftime("%Y/%m/%d") for n in range((last - first).days + 1)]
    try:
        files = spark.read.text(f"{root.rstrip('/')}/{{{','.join(days)}}}", wholetext=True)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_LINE_SCHEMA)
    path = F.col("_metadata.file_path")
    delivered = F.regexp_extract(F.col("file_name"), r"(\d{4}-\d\d-\d\d-\d\d-\d\d-\d\d)", 1)
    named = files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_extract(path, r"(\d{4}/\d\d/\d\d)/[^/]*$", 1).alias("log_day"),
        F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1).alias("lines"),
    )
    return named.select(
        "file_name", "log_day", F.try_to_timestamp(delivered, F.lit("yyyy-MM-dd-HH-mm-ss")).alias("delivered_at"),
        F.posexplode("lines").alias("at", "line"),
    ).select("file_name", "log_day", "delivered_at", (F.col("at") + 1).alias("line_no"), "line")


def read_object_pages(spark: SparkSession, path: str) -> DataFrame:
    """``key`` and ``size`` of every object in exported pages of an object listing, one JSON document a file.

    A page without ``Contents`` adds nothing.
    """
    pages = spark.read.json(path, schema="Contents array<struct<Key:string,Size:long>>", multiLine=True)
    return pages.select(F.explode("Contents").alias("object")).select(F.col("object.Key").alias("key"), F.col("object.Size").alias("size"))


def read_access_point_pages(spark: SparkSession, path: str) -> DataFrame:
    """Exported pages of the access point listing, one JSON document a file, as ``access_point_pages``."""
    pages = spark.read.json(path, schema=ACCESS_POINT_PAGE_SCHEMA, multiLine=True)
    points = F.transform("AccessPointList", lambda point: F.struct(
        point["Name"].alias("name"), point["NetworkOrigin"].alias("network_origin"), point["Bucket"].alias("bucket"),
        point["AccessPointArn"].alias("access_point_arn"), point["Alias"].alias("alias")))
    return pages.select(F.monotonically_increasing_id().alias("page_id"), points.alias("access_points"),
                        F.col("NextToken").alias("next_token"))
