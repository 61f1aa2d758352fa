"""The monthly statement on a hand-worked ledger and storage series."""

from datetime import datetime, timezone

from meterline.plans.statement import monthly_statement
from meterline.schemas import LEDGER_SCHEMA, STORAGE_SAMPLE_SCHEMA

FEB = datetime(2025, 2, 14, tzinfo=timezone.utc)
CALLS, REGION = "AWS-S3-API-CALLS", "AWS-S3-DATA-TRANSFER-OUT-REGION"


def _event(uuid, start, sku, workspace, quantity, written):
    return uuid, start, None, sku, None, workspace, quantity, datetime(2025, 3, written)


def _sample(at, workspace, rate):
    return None, at, "AWS-S3-STORAGE", None, workspace, rate


def test_statement_of_a_month(spark):
    ledger = [
        _event("a", "2025-02-01T00:00:00+00:00", CALLS, "x", 5.0, 2),
        _event("a", "2025-02-01T00:00:00+00:00", CALLS, "x", 9.0, 3),  # written again with another quantity
        _event("b", "2025-02-28T00:00:00+00:00", CALLS, "x", 2.0, 1),
        _event("c", "2025-01-31T00:00:00+00:00", CALLS, "x", 100.0, 1),  # another month
        _event("d", "2025-03-01T00:00:00+00:00", CALLS, "x", 100.0, 1),
        _event("e", "2025-02-03T00:00:00+00:00", REGION, "gone", 0.0, 1),  # no longer listed
        _event("f", "2025-02-03T00:00:00+00:00", "OTHER", "x", 7.0, 1),
    ]
    samples = [
        _sample("2025-01-31T12:00:00+00:00", "x", 2.0),  # counts from the month's first hour: 12 h
        _sample("2025-02-01T12:00:00+00:00", "x", 1.0),  # 36 h
        _sample("2025-02-03T00:00:00+00:00", "x", 0.0),
        _sample("2025-02-28T18:00:00+00:00", "x", 4.0),  # 6 h until the month ends
        _sample("2025-03-02T00:00:00+00:00", "x", 50.0),
        _sample("2025-02-28T22:00:00+00:00", "late", 3.0),  # nothing before its first sample: 2 h
        _sample("2025-03-02T00:00:00+00:00", "new", 50.0),
        _sample("2024-12-01T00:00:00+00:00", "old", 1.0),  # held all month: 672 h
    ]
    frames = spark.createDataFrame(ledger + ledger[:1], LEDGER_SCHEMA), spark.createDataFrame(samples + samples[:1], STORAGE_SAMPLE_SCHEMA)
    got = {(r.workspace, r.sku.removeprefix("AWS-S3-")): r.quantity for r in monthly_statement(*frames, FEB).collect()}
    assert got == {
        ("x", "API-CALLS"): 7.0,
        ("gone", "DATA-TRANSFER-OUT-REGION"): 0.0,
        ("x", "STORAGE"): 24.0 + 36.0 + 24.0,
        ("late", "STORAGE"): 6.0,
        ("new", "STORAGE"): 0.0,
        ("old", "STORAGE"): 672.0,
    }
