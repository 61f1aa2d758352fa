"""Ledger upkeep and idempotent sinks on small, made-up ledgers."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from meterline.operators.periods import Periods, billing_grid
from meterline.plans.ledger import (
    append_new_events, first_copies, merge_billing_events, new_events, pending_periods, replay_conflicts,
    restate_periods, store_ledger,
)
from meterline.schemas import LEDGER_SCHEMA
from meterline.session import fresh_dir
from meterline.sources.sinks import write_billing_events

T0 = datetime(2025, 2, 1, tzinfo=timezone.utc)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _row(uuid, start, sku, ws, q, written):
    end = (datetime.fromisoformat(start) + timedelta(days=1)).isoformat()
    return (uuid, start, end, sku, None, ws, q, written)


def test_first_copy_and_conflicts(spark):
    w1, w2 = datetime(2025, 2, 2, 4), datetime(2025, 2, 3, 4)
    rows = [_row("a", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "x", 5.0, w1),
            _row("a", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "x", 7.0, w2),
            _row("b", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "y", 3.0, w1),
            _row("b", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "y", 2.0, w1),
            _row("c", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "z", 1.0, w1),
            _row("c", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "z", 1.0, w1)]
    ledger = _ledger(spark, rows)
    first = {r.uuid: r.quantity for r in first_copies(ledger).collect()}
    assert first == {"a": 5.0, "b": 2.0, "c": 1.0}
    conflicts = {r.uuid: (r.n_copies, r.first_quantity, r.last_quantity) for r in replay_conflicts(ledger).collect()}
    assert conflicts == {"a": (2, 5.0, 7.0), "b": (2, 2.0, 3.0)}


def test_tied_copies_are_ordered_by_what_they_say(spark):
    at, day = datetime(2025, 2, 2), "2025-02-01T00:00:00+00:00"
    tied = [_row("a", day, "S2", "x", 1.0, at), _row("a", day, "S1", "x", 1.0, at), _row("a", day, "S0", "y", 1.0, at),
            _row("a", day, "S0", "x", 3.0, at), _row("a", "2025-01-01T00:00:00+00:00", "S1", "x", 1.0, at)]
    for rows in (tied, tied[::-1]):
        [got] = replay_conflicts(_ledger(spark, rows).coalesce(1)).collect()
        assert tuple(got) == ("a", "x", "S1", "2025-01-01T00:00:00+00:00", 5, 1.0, 3.0)
        assert [(r.sku, r.event_start[:7]) for r in first_copies(_ledger(spark, rows)).collect()] == [("S1", "2025-01")]


def test_pending_merge_and_restate(spark):
    ws = spark.createDataFrame([("x",), ("y",)], "workspace string")
    periods = Periods(T0, timedelta(days=1), 3)
    grid = billing_grid(ws, periods, "bucket")
    ledger = _ledger(spark, [
        _row("a", "2025-02-01T00:00:00+00:00", "AWS-S3-API-CALLS", "x", 5.0, datetime(2025, 2, 2)),
        _row("t", "2025-02-02T00:00:00+00:00", "AWS-S3-DATA-TRANSFER-OUT-REGION", "x", 1.0, datetime(2025, 2, 3)),
        _row("o", "2025-02-02T00:00:00+00:00", "AWS-S3-API-CALLS", "other", 1.0, datetime(2025, 2, 3)),
    ])
    pending = {(r.workspace, r.interval_start.day) for r in pending_periods(grid, ledger).collect()}
    assert pending == {("x", 2), ("x", 3), ("y", 1), ("y", 2), ("y", 3)}
    events = ledger.drop("written_at").withColumn("quantity", F.col("quantity") + 10).unionByName(
        spark.createDataFrame([("n", "2025-02-03T00:00:00+00:00", "2025-02-04T00:00:00+00:00", "AWS-S3-API-CALLS",
                                None, "y", 0.0)], ledger.drop("written_at").schema))
    assert [r.uuid for r in new_events(events, ledger).collect()] == ["n"]
    at = datetime(2025, 3, 1, 4, tzinfo=timezone.utc)
    merged = merge_billing_events(ledger, events, at)
    assert {r.uuid: r.quantity for r in merged.collect()} == {"a": 5.0, "t": 1.0, "o": 1.0, "n": 0.0}
    again = merge_billing_events(merged, events, at)
    assert sorted(again.collect()) == sorted(merged.collect())
    restated = restate_periods(ledger, events, [datetime(2025, 2, 2, tzinfo=timezone.utc)], at)
    got = {(r.uuid, r.quantity) for r in restated.collect()}
    assert got == {("a", 5.0), ("t", 11.0), ("o", 11.0)}


def test_sink_write_twice_keeps_one_copy(spark):
    events = spark.createDataFrame(
        [("u1", "2025-02-01T00:00:00+00:00", "2025-02-02T00:00:00+00:00", "AWS-S3-API-CALLS", None, "x", 1.0),
         ("u1", "2025-02-01T00:00:00+00:00", "2025-02-02T00:00:00+00:00", "AWS-S3-API-CALLS", None, "x", 1.0),
         ("u2", "2025-02-02T00:00:00+00:00", "2025-02-03T00:00:00+00:00", "AWS-S3-API-CALLS", None, "x", 2.0)],
        "uuid string, event_start string, event_end string, sku string, user string, workspace string, quantity double")
    path = fresh_dir(spark, "sink")
    write_billing_events(events, path)
    sink = write_billing_events(events, path)
    rows = sink.collect()
    assert sorted(r.uuid for r in rows) == ["u1", "u2"]
    assert {r.uuid: str(r.event_date) for r in rows} == {"u1": "2025-02-01", "u2": "2025-02-02"}


def test_stored_ledger_is_the_same_after_a_second_run(spark):
    day1, day2, at = "2025-02-01T00:00:00+00:00", "2025-02-02T00:00:00+00:00", datetime(2025, 3, 1, 4)
    ledger = _ledger(spark, [_row("a", day1, "AWS-S3-API-CALLS", "x", 5.0, datetime(2025, 2, 2))] * 2
                     + [_row("b", day2, "AWS-S3-API-CALLS", "x", 1.0, datetime(2025, 2, 3))])
    events = _ledger(spark, [_row("b", day2, "AWS-S3-API-CALLS", "x", 9.0, at),
                             _row("c", day2, "AWS-S3-API-CALLS", "y", 2.0, at)]).drop("written_at")
    additions = fresh_dir(spark, "additions")
    for _ in range(2):
        assert [r.uuid for r in append_new_events(events, ledger, additions, at).collect()] == ["c"]
    merged = store_ledger(merge_billing_events(ledger, events, at), fresh_dir(spark, "ledger"))
    assert {(r.uuid, r.quantity) for r in merged.collect()} == {("a", 5.0), ("b", 1.0), ("c", 2.0)}
    again = store_ledger(merge_billing_events(merged, events, at), fresh_dir(spark, "ledger"))
    assert sorted(again.drop("user").collect()) == sorted(merged.drop("user").collect())
    starts = [datetime(2025, 2, 2, tzinfo=timezone.utc)]
    for _ in range(2):
        ledger = store_ledger(restate_periods(ledger, events, starts, at), fresh_dir(spark, "ledger"))
        assert sorted((r.uuid, r.quantity) for r in ledger.collect()) == [("a", 5.0), ("a", 5.0), ("b", 9.0), ("c", 2.0)]
