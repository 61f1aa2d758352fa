"""Server access logs: raw lines to typed columns, day folders and the log table.

A raw line holds 24 space-separated fields and an optional 25th
(``accesspointarn``); anything after that is ignored.  Bare fields are runs of
non-space characters, the time sits in ``[...]``, and quoted fields are ``-``
or ``"..."`` with the quotes kept.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.timefmt import request_time
from meterline.schemas import ACCESS_LOG_COLUMNS, ACCESS_LOG_FIELDS, ACCESS_LOG_SCHEMA, LONG_COLUMNS
from meterline.session import newest_time
from meterline.settings import utc
from meterline.sources.sinks import read_sink

_TOKEN = {"bare": r"([^ ]*)", "bracketed": r"\[([^\]]*)\]", "quoted": r'(-|"[^"]*")'}

# The whole-line pattern: 24 required fields, then an optional space and bare field.
LINE_PATTERN = (
    "^"
    + " ".join(_TOKEN[kind] for _, kind in ACCESS_LOG_FIELDS if kind != "optional")
    + r"(?: ([^ ]*))?.*$"
)

# Separator placed between the captured fields; a field holding it falls back
# to per-field extraction.
_SEP = "\u001f"
_N_FIELDS = len(ACCESS_LOG_FIELDS)
# First alternative: the record; second: any other line, which captures nothing.
_SPLIT_PATTERN = "(?s)" + LINE_PATTERN + "|^.*$"
_SPLIT_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, _N_FIELDS + 1))
_URI_INDEX = ACCESS_LOG_COLUMNS.index("request_uri") + 1

LINE_KEY = ["file_name", "line_no"]
# Columns of a parsed log record, in order.
PARSED_COLUMNS = LINE_KEY + ACCESS_LOG_COLUMNS + ["log_date", "request_ts"]
REJECT_COLUMNS = LINE_KEY + ["log_day", "line"]

# The ingested log table: records by day and batch, and the finished batches.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + ACCESS_LOG_SCHEMA.fields
    + [T.StructField("request_ts", T.TimestampType()), T.StructField("batch", T.StringType())]
)
BATCH_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), T.StructField("delivered_until", T.TimestampType())])


def _field_parts(line: Column) -> Column:
    """All 25 captured fields in one regex pass, as an array (empty strings if no match)."""
    return F.split(F.regexp_replace(line, _SPLIT_PATTERN, _SPLIT_REPLACEMENT), _SEP, -1)


def _typed(name: str, text: Column) -> Column:
    if name in LONG_COLUMNS:
        return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    if name == "accesspointarn":
        return F.when(text != "", text)
    return text


def split_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``__parts`` (the captured fields) and ``__ok`` (whether the line is a record).

    The parse sits under an ``explode`` so filters on parsed fields cannot be
    pushed below it and repeat the regex.  A record has a request URI; only a
    record's own text can add further parts.
    """
    parts = _field_parts(F.col(line_col))
    is_record = (F.size("__parts") > _N_FIELDS) | (F.element_at("__parts", _URI_INDEX) != "")
    return lines.select("*", F.explode(F.array(parts)).alias("__parts")).withColumn(
        "__ok", F.coalesce(is_record, F.lit(False))
    )


def _typed_fields(line_col: str) -> list[Column]:
    parts = F.col("__parts")
    clean = F.size(parts) == _N_FIELDS
    cols = []
    for i, name in enumerate(ACCESS_LOG_COLUMNS, start=1):
        text = F.when(clean, F.element_at(parts, i)).otherwise(
            F.regexp_extract(F.col(line_col), "(?s)" + LINE_PATTERN, i))
        cols.append(_typed(name, text).alias(name))
    return cols


def parse_access_logs(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed access-log rows for the lines that match the record pattern.

    Keeps the ``keep`` columns of the line, then the 25 log columns,
    ``log_date`` (the ``yyyy/MM/dd`` folder) and ``request_ts`` (the request
    time in UTC, null when it is no real time).  ``bytessent`` and
    ``objectsize`` are null unless all digits; an empty ``accesspointarn`` is
    null.  Repeated lines stay.
    """
    split = split_log_lines(lines).where(F.col("__ok"))
    typed = split.select(
        *[F.col(c) for c in keep],
        *_typed_fields("line"),
        F.try_to_date(F.col("log_day"), "yyyy/MM/dd").alias("log_date"),
    )
    return typed.withColumn("request_ts", request_time("requestdatetime"))


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not access-log records (empty, truncated or garbage), unchanged."""
    return split_log_lines(lines).where(~F.col("__ok")).select(*REJECT_COLUMNS)


def store_log_lines(lines: DataFrame, path: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines once and store them at ``path``, records apart from rejected lines.

    Returns the stored records with ``columns`` (by default all parsed ones), and
    the rejected lines as :func:`rejected_log_lines` gives them.
    """
    columns = columns or PARSED_COLUMNS
    split = split_log_lines(lines).select(
        *LINE_KEY, "log_day", *_typed_fields("line"),
        F.try_to_date(F.col("log_day"), "yyyy/MM/dd").alias("log_date"),
        F.when(~F.col("__ok"), F.col("line")).alias("line"),
        F.when(F.col("__ok"), "record").otherwise("rejected").alias("kind"),
    )
    parsed = split.withColumn("request_ts", request_time("requestdatetime"))
    parsed = parsed.select(*dict.fromkeys([*columns, *REJECT_COLUMNS]), "kind")
    parsed.write.partitionBy("kind").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    return stored.where("kind = 'record'").select(*columns), stored.where("kind = 'rejected'").select(*REJECT_COLUMNS)


def lines_in_day_folders(lines: DataFrame, first_day: datetime, last_day: datetime) -> DataFrame:
    """Raw lines whose ``yyyy/MM/dd`` folder lies between two days, both included.

    Zero-padded folder names order like dates, so this is a range predicate
    that reaches the Parquet scan.
    """
    lo, hi = utc(first_day).strftime("%Y/%m/%d"), utc(last_day).strftime("%Y/%m/%d")
    return lines.where(F.col("log_day").between(lo, hi))


def scan_log_days(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Rows of a typed log table filed from the UTC day of ``start`` to that of ``end``."""
    return logs.where(F.col("log_date").between(F.lit(utc(start).date()), F.lit(utc(end).date())))


def with_request_ts(logs: DataFrame) -> DataFrame:
    """Add ``request_ts`` to a typed log table that lacks it."""
    if "request_ts" in logs.columns:
        return logs
    return logs.withColumn("request_ts", request_time("requestdatetime"))


def requests_in_range(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Rows whose request time lies in ``[start, end]``, whatever folder holds them."""
    logs = with_request_ts(logs)
    return logs.where(F.col("request_ts").between(F.lit(utc(start)), F.lit(utc(end))))


def register_log_table(spark: SparkSession, lines: DataFrame, table: str, path: str) -> DataFrame:
    """Store the parsed lines in the new folder ``path`` as a ``log_date``-partitioned table named ``table``.

    A table of that name from an earlier run is pointed to the new folder, so
    running again leaves the same rows; its old files stay.  A table that owns
    its files is refused.  Returns the table.
    """
    replaced = spark.catalog.tableExists(table)
    if replaced and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} owns its files and is not replaced")
    records = parse_access_logs(lines)
    records.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    if replaced:
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in records.schema)
    # Named columns, because a table without records has no files to take them from.
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (log_date) LOCATION {{path}}", path=path)
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested log table at ``path``: the records of every finished batch.

    What a stopped run left behind belongs to no finished batch and is not read.
    """
    finished = read_sink(spark, f"{path}/batches", BATCH_SCHEMA).select("batch")
    records = read_sink(spark, f"{path}/records", INGESTED_SCHEMA)
    return records.join(F.broadcast(finished), "batch", "left_semi").drop("batch")


def ingest_new_log_files(lines: DataFrame, path: str, start: datetime) -> tuple[DataFrame, datetime]:
    """Append the records of files delivered after the last ingested point to a day-partitioned table.

    The records of a run are written first, under a batch name of their own, and
    then the batch with the newest delivery time it covers.  That time is the
    next run's cursor (``start`` for a new table), so a run that stops halfway is
    repeated whole and no file is taken twice.  Delivery time decides, not
    request time or folder, so a late file with old requests is picked up.
    Returns the appended records and the new cursor; see :func:`read_ingested`.
    """
    spark = lines.sparkSession
    last = newest_time(read_sink(spark, f"{path}/batches", BATCH_SCHEMA), "delivered_until")
    cursor = max(filter(None, [utc(start), last]))
    fresh = lines.where(F.col("delivered_at") > F.lit(cursor))
    newest = newest_time(fresh, "delivered_at")
    if newest is None:
        return parse_access_logs(fresh.limit(0)), cursor
    # Bound the batch by the cursor it will record, so files arriving while
    # this runs are left for the next run.
    records = parse_access_logs(fresh.where(F.col("delivered_at") <= F.lit(newest)))
    batch = uuid.uuid4().hex
    (records.withColumn("batch", F.lit(batch)).hint("rebalance", "log_date")
     .write.mode("append").partitionBy("log_date", "batch").parquet(f"{path}/records"))
    finished = spark.createDataFrame([(batch, newest)], BATCH_SCHEMA).coalesce(1)
    finished.write.mode("append").parquet(f"{path}/batches")
    return records, newest
