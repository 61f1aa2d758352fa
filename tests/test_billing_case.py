"""A hand-worked metering case over raw lines, under the default and the strict rules."""

from datetime import datetime, timedelta, timezone

import pytest

from meterline.operators.periods import Periods
from meterline.operators.workspaces import read_access_points, workspace_names, workspace_set
from meterline.plans.billing import BillingRules, access_billing_events
from meterline.plans.storage import storage_samples
from meterline.settings import MeteringSettings

SETTINGS = MeteringSettings(bucket="ws-bucket", name_prefix="aws-prefix-", home_region="eu-west-2")
HOURS = Periods(datetime(2025, 2, 2, 12, tzinfo=timezone.utc), timedelta(hours=1), 2)


def _line(rid, time, key, path, ip, sent, verb="GET"):
    return (f'owner ws-bucket [02/Feb/2025:{time}] {ip} user {rid} REST.{verb}.OBJECT {key} "{verb} {path} HTTP/1.1" '
            f'200 - {sent} 8388608 12 11 "-" "demo/1.0 (x y)" - host SigV4 cipher AuthHeader s3.example.com TLSv1.3')


# Made-up requests, one per rule the case exercises.
LINES = [
    _line("R1", "12:10:00 +0000", "ws1/a", "/ws1/a", "3.8.0.146", 8388608),
    _line("R2", "13:00:00 +0000", "ws1/a", "/ws1/a", "89.241.216.125", 1073741824),
    _line("R3", "12:20:00 +0000", "ws1/b", "/ws1/b", "3.5.140.0", "-", verb="PUT"),
    _line("R4", "12:30:00 +0000", "ws1/a", "/ws1/a", "-", 1073741824),
    _line("R5", "12:40:00 +0000", "-", "/?prefix=ws10%2F", "89.241.216.125", 500),
    _line("R6", "12:50:00 +0000", "ws10/c", "/ws10/c?prefix=ws10/", "89.241.216.126", 536870912),
    _line("R7", "14:30:00 +0100", "ws1/a", "/ws1/a", "3.8.0.147", 2147483648),
    "not a log line",
]


@pytest.fixture()
def inputs(spark):
    rows = [("f1", "2025/02/02", datetime(2025, 2, 2, 15), i + 1, t) for i, t in enumerate(LINES)]
    # A copy of R1 filed in the next day's folder, which the 12:00 period never reads.
    rows.append(("f2", "2025/02/03", datetime(2025, 2, 3, 1), 1, LINES[0]))
    lines = spark.createDataFrame(rows, "file_name string, log_day string, delivered_at timestamp, line_no int, line string")
    aps = [("aws-prefix-ws1-s3", "ws-bucket"), ("aws-prefix-ws10-s3", "ws-bucket"), ("aws-prefix-idle-s3", "ws-bucket"),
           ("aws-prefix-other-s3", "other-bucket")]
    pages = spark.createDataFrame(
        [(1, [{"name": n, "network_origin": None, "bucket": b, "access_point_arn": None, "alias": None} for n, b in aps],
          None)],
        "page_id long, access_points array<struct<name:string,network_origin:string,bucket:string,"
        "access_point_arn:string,alias:string>>, next_token string")
    ranges = spark.createDataFrame(
        [("3.8.0.0/14", "eu-west-2", "S3", "eu-west-2"), ("3.8.0.0/24", "eu-west-2", "AMAZON", "eu-west-2"),
         ("3.5.140.0/22", "ap-northeast-2", "S3", "ap-northeast-2")],
        "ip_prefix string, region string, service string, network_border_group string")
    return lines, pages, ranges


def _events(spark, inputs, strict):
    lines, pages, ranges = inputs
    w = workspace_set(read_access_points(pages), SETTINGS.bucket, SETTINGS.name_prefix, strict)
    ev = access_billing_events(lines, w, ranges, HOURS, SETTINGS, BillingRules(strict=strict))
    return {(r.workspace, r.event_start[11:16], r.sku.replace("AWS-S3-", "")): r.quantity for r in ev.collect()}


def test_default_rules(spark, inputs):
    got = _events(spark, inputs, strict=False)
    assert got == {
        ("ws1", "12:00", "API-CALLS"): 6.0, ("ws1", "12:00", "DATA-TRANSFER-OUT-REGION"): 0.007812,
        ("ws1", "12:00", "DATA-TRANSFER-OUT-INTERREGION"): 0.0, ("ws1", "12:00", "DATA-TRANSFER-OUT-INTERNET"): 1.0,
        ("ws1", "13:00", "API-CALLS"): 2.0, ("ws1", "13:00", "DATA-TRANSFER-OUT-REGION"): 2.0,
        ("ws1", "13:00", "DATA-TRANSFER-OUT-INTERNET"): 1.0,
        ("ws10", "12:00", "API-CALLS"): 3.0, ("ws10", "12:00", "DATA-TRANSFER-OUT-INTERNET"): 0.5,
        ("ws10", "13:00", "API-CALLS"): 0.0,
        ("idle", "12:00", "API-CALLS"): 0.0, ("idle", "13:00", "API-CALLS"): 0.0,
    }


def test_strict_rules(spark, inputs):
    got = _events(spark, inputs, strict=True)
    assert got == {
        ("ws1", "12:00", "API-CALLS"): 3.0, ("ws1", "12:00", "DATA-TRANSFER-OUT-REGION"): 0.007812,
        ("ws1", "12:00", "DATA-TRANSFER-OUT-INTERREGION"): 0.0,
        ("ws1", "13:00", "API-CALLS"): 2.0, ("ws1", "13:00", "DATA-TRANSFER-OUT-REGION"): 2.0,
        ("ws1", "13:00", "DATA-TRANSFER-OUT-INTERNET"): 1.0,
        ("ws10", "12:00", "API-CALLS"): 2.0, ("ws10", "12:00", "DATA-TRANSFER-OUT-INTERNET"): 0.5,
        ("ws10", "13:00", "API-CALLS"): 0.0,
        ("idle", "12:00", "API-CALLS"): 0.0, ("idle", "13:00", "API-CALLS"): 0.0,
    }


def test_storage_prefix_rule(spark, inputs):
    _, pages, _ = inputs
    inv = spark.createDataFrame(
        [(datetime(2025, 3, 1, 1), "ws-bucket", "ws1/a", 2 ** 30), (datetime(2025, 3, 1, 1), "ws-bucket", "ws1/a", 2 ** 30),
         (datetime(2025, 3, 1, 1), "ws-bucket", "ws10/c", 2 ** 31), (datetime(2025, 2, 1, 1), "ws-bucket", "ws1/z", 2 ** 40),
         (datetime(2025, 3, 1, 1), "other", "ws1/q", 2 ** 40), (datetime(2025, 3, 1, 1), "ws-bucket", "ws1/n", None)],
        "snapshot_time timestamp, bucket string, key string, size long")
    for strict, expected in ((False, {"ws1": 3.0, "ws10": 2.0, "idle": 0.0}), (True, {"ws1": 1.0, "ws10": 2.0, "idle": 0.0})):
        w = workspace_set(read_access_points(pages), SETTINGS.bucket, SETTINGS.name_prefix, strict)
        rows = storage_samples(inv, w, SETTINGS.bucket, strict).collect()
        assert {r.workspace: r.rate for r in rows} == expected
        assert {r.sample_time for r in rows} == {"2025-03-01T01:00:00+00:00"}


def test_inner_s3_naming(spark):
    pages = spark.createDataFrame(
        [(1, [{"name": "aws-prefix-my-s3-data-s3", "network_origin": None, "bucket": "ws-bucket",
               "access_point_arn": None, "alias": None}], None)],
        "page_id long, access_points array<struct<name:string,network_origin:string,bucket:string,"
        "access_point_arn:string,alias:string>>, next_token string")
    aps = read_access_points(pages)
    assert workspace_names(aps, "ws-bucket", "aws-prefix-").first().workspace == "my-data"
    assert workspace_names(aps, "ws-bucket", "aws-prefix-", strict=True).first().workspace == "my-s3-data"
