"""One metering run from made-up text logs and JSON pages, for another deployment."""

import json
from datetime import timedelta

from test_log_folders import _line

from meterline.plans.exports import ExportPaths, OutputPaths, meter_from_exports
from meterline.session import fresh_dir
from meterline.settings import MeteringSettings, utc

GIB = 1 << 30


def test_run_from_exports(spark, tmp_path):
    logs = {"2025/02/02/a": [_line("02", "team/a", "3.8.0.1", GIB), "no record", _line("02", "team/b", "9.9.9.9", 2 * GIB)]}
    for name, lines in logs.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True)
        (tmp_path / "logs" / name).write_bytes("\r".join(lines).encode())
    pages = {
        "points/1.json": {"AccessPointList": [{"Name": "shop-team-s3", "Bucket": "b"}], "NextToken": "more"},
        "points/2.json": {"AccessPointList": [{"Name": "Shop-idle-s3", "Bucket": "b"}, {"Name": "shop-far-s3", "Bucket": "c"}]},
        "objects/1.json": {"Contents": [{"Key": "team/a", "Size": GIB}, {"Key": "teams", "Size": GIB}], "KeyCount": 2},
        "objects/2.json": {"KeyCount": 0},
        "objects/3.json": {"Contents": [{"Key": "team/b", "Size": 2 * GIB}, {"Key": "else", "Size": 5}]},
    }
    for name, page in pages.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps(page, indent=1))
    ranges = [("3.8.0.0/14", "eu-west-1", "S3", "eu-west-1")]
    ip_ranges = spark.createDataFrame(ranges, "ip_prefix string, region string, service string, network_border_group string")
    settings = MeteringSettings("b", "shop-", "eu-west-1", timedelta(hours=6), as_of=utc("2025-02-02T22:00:00Z"), backfill_periods=3)

    def run(logs_folder, outputs):
        exports = ExportPaths(str(tmp_path / logs_folder), str(tmp_path / "points"), str(tmp_path / "objects"))
        got = meter_from_exports(spark, exports, ip_ranges, settings, outputs).collect()
        return sorted((r.record, r.workspace, r.sku.removeprefix("AWS-S3-"), r.start_time[:13], r.quantity) for r in got)

    hours = ["2025-02-02T00", "2025-02-02T06", "2025-02-02T12"]
    noon = hours[1:]  # requests at noon lie in the periods on both sides of it
    calls = {("team", hour): 2.0 for hour in noon}
    want = [("event", name, "API-CALLS", hour, calls.get((name, hour), 0.0)) for name in ("idle", "team") for hour in hours]
    want += [("event", "team", f"DATA-TRANSFER-OUT-{kind}", hour, gib) for kind, gib in (("REGION", 1.0), ("INTERNET", 2.0)) for hour in noon]
    samples = [("sample", "idle", "STORAGE", "2025-02-02T22", 0.0), ("sample", "team", "STORAGE", "2025-02-02T22", 4.0)]
    sinks = fresh_dir(spark, "events"), fresh_dir(spark, "samples")
    for _ in range(2):  # a repeated run adds nothing
        assert run("logs", OutputPaths(fresh_dir(spark, "lines"), *sinks)) == sorted(want + samples)
    idle = [row[:4] + (0.0,) for row in want if row[2] == "API-CALLS"]
    assert run("no-logs", OutputPaths(*(fresh_dir(spark, "run") for _ in range(3)))) == sorted(idle + samples)
