"""Billing from text log files in day folders and an exported listing, for another deployment."""

import json
from datetime import datetime, timezone

from meterline import jobs
from meterline.settings import MeteringSettings
from meterline.sources.log_folders import read_access_point_pages, read_log_folders

DAY = datetime(2025, 2, 2, tzinfo=timezone.utc)


def _line(day, key, ip, sent):
    return (f'owner other-bucket [{day}/Feb/2025:12:00:00 +0000] {ip} user R REST.GET.OBJECT {key} "GET /{key} HTTP/1.1" '
            f'200 - {sent} {sent} 12 11 "-" "demo/1.0" - host SigV4 cipher AuthHeader s3.example.com TLSv1.3')


def test_text_folders_are_billed(spark, tmp_path):
    # Made-up log files: two in one day folder, one in the next, and one outside the days read.
    gib = 1 << 30
    files = {
        "2025/02/02/2025-02-02-13-00-00-AA": [_line("02", "team/a", "3.8.0.1", gib), "junk", _line("02", "team/b", "9.9.9.9", 2 * gib)],
        "2025/02/02/2025-02-02-14-00-00-BB": [_line("02", "else/a", "9.9.9.9", gib)],
        "2025/02/03/2025-02-03-01-00-00-CC": [_line("02", "team/c", "9.9.9.9", gib)],
        "2025/02/09/2025-02-09-01-00-00-DD": [_line("02", "team/c", "9.9.9.9", gib)],
    }
    for name, lines in files.items():
        file = tmp_path / "logs" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines) + "\n")
    page = {"AccessPointList": [{"Name": "shop-team-s3", "Bucket": "other-bucket"}, {"Name": "shop-idle-s3", "Bucket": "x"}]}
    (tmp_path / "page.json").write_text(json.dumps(page, indent=1))

    lines = read_log_folders(spark, str(tmp_path / "logs"), DAY, datetime(2025, 2, 5, tzinfo=timezone.utc))
    assert sorted((r.file_name[-2:], r.line_no) for r in lines.collect()) == [
        ("AA", 1), ("AA", 2), ("AA", 3), ("BB", 1), ("CC", 1)]
    assert {(r.log_day, r.hour) for r in lines.selectExpr("log_day", "hour(delivered_at) as hour").collect()} == {
        ("2025/02/02", 13), ("2025/02/02", 14), ("2025/02/03", 1)}

    folder = tmp_path / "tables"
    lines.write.parquet(str(folder / "log_lines.parquet"))
    read_access_point_pages(spark, str(tmp_path / "page.json")).write.parquet(str(folder / "access_point_pages.parquet"))
    ranges = [("3.8.0.0/14", "eu-west-2", "S3", "eu-west-2")]
    spark.createDataFrame(ranges, "ip_prefix string, region string, service string, network_border_group string").write.parquet(
        str(folder / "ip_ranges.parquet"))
    settings = MeteringSettings(bucket="other-bucket", name_prefix="shop-", since=DAY,
                                as_of=datetime(2025, 2, 3, 4, tzinfo=timezone.utc))
    events = jobs.access_billing_events(spark, str(folder), settings)
    assert {(r.workspace, r.event_start[:10], r.sku, r.quantity) for r in events.collect()} == {
        ("team", "2025-02-02", "AWS-S3-API-CALLS", 3.0),
        ("team", "2025-02-02", "AWS-S3-DATA-TRANSFER-OUT-REGION", 1.0),
        ("team", "2025-02-02", "AWS-S3-DATA-TRANSFER-OUT-INTERNET", 3.0),
    }
