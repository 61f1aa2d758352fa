"""Runs that fail, are repeated or restarted: what they leave in their outputs."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from meterline import jobs
from meterline.operators.storage import inventory_changes
from meterline.plans import revisions
from meterline.plans.metering_runs import MeteringRuns
from meterline.schemas import LOG_LINE_SCHEMA
from meterline.session import fresh_dir
from meterline.sources import outbox
from meterline.sources.attempts import read_outcomes
from meterline.streaming.alerts import AlertPaths, EgressAlerts

GIB = 1 << 30
RANGES = "ip_prefix string, region string, service string, network_border_group string"


def _line(key, sent, day="03", ip="89.241.216.125"):
    """A made-up log line for a download on a February day."""
    return (f'owner b [{day}/Feb/2025:10:00:00 +0000] {ip} user R REST.GET.OBJECT {key} "GET /{key} HTTP/1.1" 200 - {sent} '
            f'9 12 11 "-" "demo" - host SigV4 cipher AuthHeader s3.example.com TLSv1.3')


def _lines(spark, rows):
    """Log lines from (folder day, delivery time, text)."""
    rows = [(f"f{i}", f"2025/02/{day}", at, i, text) for i, (day, at, text) in enumerate(rows)]
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def test_only_the_failed_half_runs_again(spark, data_dir):
    class Unlucky(MeteringRuns):
        def billing_rows(self, now):
            if now == first:
                raise OSError("made-up failure")
            return super().billing_rows(now)

    t = jobs.Tables(spark, str(data_dir / "sf0.001"))
    first = datetime(2025, 2, 8, 4, tzinfo=timezone.utc)
    later = first + timedelta(minutes=10)
    runs = Unlucky(t.log_lines, t.access_point_pages, t.ip_ranges, t.object_inventory, t.settings, fresh_dir(spark, "e"), fresh_dir(spark, "s"))
    assert runs.attempt(first, first) == ["billing"]
    assert {row.record for row in runs.records().collect()} == {"sample"}
    assert runs.attempt(first, later) == []
    assert runs.attempt(first, later) == []
    times = {(row.record, row.run_at.replace(tzinfo=None)) for row in runs.records().collect()}
    assert len(times) == 2 and len({at for _, at in times}) == 2
    errors = [row.error for row in read_outcomes(spark, runs.events).orderBy("at").collect()]
    assert errors == ["OSError: made-up failure", None]


def test_a_level_is_reported_once_whatever_the_batches(spark):
    at = [datetime(2025, 2, 3, 12) + timedelta(hours=12 * k) for k in range(6)]
    parts = [
        [("03", at[0], _line("ws/a", GIB - 1)), ("03", at[1], _line("ws/a", GIB, ip="-")), ("03", at[1], _line("other/a", GIB))],
        # One delivery in two batches: both its lines count at that instant.
        [("04", at[2], _line("ws/b", 1))],
        [("04", at[2], _line("ws/b", 5)), ("04", at[3], _line("ws/b", 20 * GIB, ip="2001:db8::1"))],
        [("05", at[5], _line("ws/a", 0))],
    ]
    workspaces = spark.createDataFrame([("ws",), ("idle",)], "workspace string")
    landing = fresh_dir(spark, "landing")
    paths = AlertPaths(*(fresh_dir(spark, name) for name in ("sent", "totals", "cp")))

    def run(finish):
        alerts = EgressAlerts(spark, workspaces, datetime(2025, 2, 1), datetime(2025, 3, 1), paths)
        alerts.run(landing, finish=finish)
        return sorted((r.workspace, r.level_gib, r.bytes) for r in alerts.alerts().collect())

    seen = []
    for part in parts:
        _lines(spark, part).coalesce(1).write.mode("append").parquet(landing)
        seen.append(run(finish=False))
    first = ("ws", 1, GIB + 5)
    assert seen[:2] == [[], []]
    assert seen[3] == [first, ("ws", 10, 21 * GIB + 5)]  # before the stream ends
    assert run(finish=True) == run(finish=True) == seen[3]


def test_late_lines_revise_metered_days_once(spark):
    lines = _lines(spark, [("03", datetime(2025, 2, 3), _line("ws/a", 7)), ("04", datetime(2025, 2, 4), _line("ws/a", 5)),
                           ("04", datetime(2025, 2, 4), _line("ws/a", 1, day="04"))])
    workspaces = spark.createDataFrame([("ws",)], "workspace string")
    ranges, path = spark.createDataFrame([("3.8.0.0/14", "eu-west-2", "S3", "eu-west-2")], RANGES), fresh_dir(spark, "revisions")

    def add(part):
        return revisions.add_new_folders(part, workspaces, ranges, "eu-west-2", path)

    with pytest.raises(ValueError):
        add(lines.where("log_day = '2025/02/04'"))
        add(lines)
    path = fresh_dir(spark, "revisions")
    assert add(lines.where("log_day = '2025/02/03'")) == [date(2025, 2, 3)]
    assert add(lines) == [date(2025, 2, 4)]
    assert add(lines) == []
    sent = revisions.read_revisions(spark, path).where("sku like '%INTERNET'").orderBy("log_date", "usage_date")
    assert [(r.log_date.day, r.usage_date.day, r.added, r.total, r.revised) for r in sent.collect()] == [
        (3, 3, 7, 7, False), (4, 3, 5, 12, True), (4, 4, 1, 1, False)]


def test_messages_are_sent_once_and_hold_their_record(spark):
    events = spark.createDataFrame(
        [(f"id{k}", "2025-02-03T00:00:00+00:00", "2025-02-04T00:00:00+00:00", "CALLS", None, 'a "b"', float(k)) for k in range(3)],
        "uuid string, event_start string, event_end string, sku string, user string, workspace string, quantity double")
    path = fresh_dir(spark, "outbox")
    for part in (events.limit(1), events, events.union(events)):
        outbox.publish(outbox.event_messages(part), path, outbox.EVENT_TOPIC)
    sent = {row.message_key: row for row in outbox.read_outbox(spark, path).collect()}
    assert outbox.read_outbox(spark, path).count() == len(sent) == 3
    assert {key: json.loads(row.value) for key, row in sent.items()} == {row.uuid: row.asDict() for row in events.collect()}


def test_inventory_changes_of_returning_objects(spark):
    def rows(day, *objects):
        return [(datetime(2025, 2, day), "b", key, size, "tag", None, None) for key, size in objects]

    inventory = spark.createDataFrame(
        rows(1, ("a", 1), ("a", 1), ("A", None)) + rows(2, ("A", None)) + rows(3, ("a", 2), ("A", 4)),
        "snapshot_time timestamp, bucket string, key string, size long, e_tag string, last_modified timestamp, storage_class string")
    got = sorted((r.snapshot_time.day, r.key, r.change, r.old_size, r.new_size) for r in inventory_changes(inventory).collect())
    assert got == [(1, "A", "added", None, None), (1, "a", "added", None, 1), (2, "a", "removed", 1, None),
                   (3, "A", "changed", None, 4), (3, "a", "added", None, 2)]
    assert inventory_changes(inventory.limit(0)).count() == 0
