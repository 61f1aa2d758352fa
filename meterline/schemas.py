"""Fixed schemas: access-log columns and the two output records."""

from __future__ import annotations

from pyspark.sql import types as T

# Access-log columns in line order, with the token kind each is written as:
# bare (no spaces), bracketed ([...], brackets dropped) or quoted ("..." or -).
ACCESS_LOG_FIELDS = [
    ("bucket_owner", "bare"), ("bucket", "bare"), ("requestdatetime", "bracketed"),
    ("remoteip", "bare"), ("requester", "bare"), ("requestid", "bare"), ("operation", "bare"),
    ("key", "bare"), ("request_uri", "quoted"), ("httpstatus", "bare"), ("errorcode", "bare"),
    ("bytessent", "bare"), ("objectsize", "bare"), ("totaltime", "bare"), ("turnaroundtime", "bare"),
    ("referrer", "quoted"), ("useragent", "quoted"), ("versionid", "bare"), ("hostid", "bare"),
    ("sigv", "bare"), ("ciphersuite", "bare"), ("authtype", "bare"), ("endpoint", "bare"),
    ("tlsversion", "bare"), ("accesspointarn", "optional"),
]
ACCESS_LOG_COLUMNS = [name for name, _ in ACCESS_LOG_FIELDS]
LONG_COLUMNS = {"bytessent", "objectsize"}

ACCESS_LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n in LONG_COLUMNS else T.StringType()) for n in ACCESS_LOG_COLUMNS]
    + [T.StructField("log_date", T.DateType())]
)

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("log_day", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("size", T.LongType()),
])

BILLING_EVENT_COLUMNS = ["uuid", "event_start", "event_end", "sku", "user", "workspace", "quantity"]
BILLING_EVENT_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("event_start", T.StringType()),
    T.StructField("event_end", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("workspace", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
])

STORAGE_SAMPLE_COLUMNS = ["uuid", "sample_time", "sku", "user", "workspace", "rate"]
STORAGE_SAMPLE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("sample_time", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("workspace", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

LEDGER_SCHEMA = T.StructType(BILLING_EVENT_SCHEMA.fields + [T.StructField("written_at", T.TimestampType())])
