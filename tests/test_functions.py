"""Column functions against Python's own implementations."""

import random
import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterline.functions.ids import uuid5_dns
from meterline.functions.timefmt import align_to_period, iso_utc, request_time
from meterline.functions.units import bytes_to_gib


def test_uuid5_matches_python(spark):
    rng = random.Random(7)
    names = ["workspace1-AWS-S3-API-CALLS-2025-02-02T12:00:00+00:00", "", "Sea-Ice-AWS-S3-STORAGE-2025-03-01T01:00:00+00:00",
             "ünïcode-ß-名前"] + ["".join(rng.choice("abc-XYZ09:+é") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", uuid5_dns(F.col("n")).alias("u")).collect()
    for r in rows:
        assert r.u == str(uuid.uuid5(uuid.NAMESPACE_DNS, r.n))


def test_known_event_ids(spark):
    cases = {
        "workspace1-AWS-S3-API-CALLS-2025-02-02T12:00:00+00:00": "aece6df7-9831-511f-89a5-43b6cd4186a4",
        "workspace1-AWS-S3-DATA-TRANSFER-OUT-REGION-2025-02-02T12:00:00+00:00": "8cab0035-1227-5d66-93aa-8233ac0f51fb",
        "workspace1-AWS-S3-STORAGE-2025-01-01T12:00:00+00:00": "e237c7a7-f325-561c-9d67-0db5e83dea93",
    }
    rows = spark.createDataFrame(list(cases.items()), "n string, e string").select(uuid5_dns(F.col("n")).alias("u"), "e")
    assert all(r.u == r.e for r in rows.collect())


def test_bytes_to_gib_rounds_half_even_like_python(spark):
    rng = random.Random(3)
    values = [0, 1, 8388608, 1073741824, 536870912, 3 * 8388608, 5 * 1073741824 // 2 ** 20]
    values += [rng.randint(0, 2 ** 45) for _ in range(2000)] + [k * 536871 for k in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "b long").select("b", bytes_to_gib(F.col("b")).alias("g"))
    for r in df.collect():
        assert r.g == round(r.b / 2 ** 30, 6), r.b
    # 8 MiB is a tie that rounds to even.
    assert spark.range(1).select(bytes_to_gib(F.lit(8388608))).first()[0] == 0.007812


def test_iso_text(spark):
    ts = [datetime(2025, 2, 1, tzinfo=timezone.utc), datetime(2025, 2, 1, 0, 0, 0, 120, tzinfo=timezone.utc),
          datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)]
    rows = spark.createDataFrame([(t,) for t in ts], "t timestamp").select(iso_utc(F.col("t")).alias("s")).collect()
    assert [r.s for r in rows] == [t.isoformat() for t in ts]


def test_request_time_parsing(spark):
    texts = {
        "02/Feb/2025:12:10:00 +0000": datetime(2025, 2, 2, 12, 10),
        "02/Feb/2025:14:30:00 +0100": datetime(2025, 2, 2, 13, 30),
        "01/Feb/2025:00:10:00 +0530": datetime(2025, 1, 31, 18, 40),
        "01/Feb/2025:00:10:00 -0500": datetime(2025, 2, 1, 5, 10),
        "29/Feb/2025:10:00:00 +0000": None,
        "2/Feb/2025:10:00:00 +0000": None,
        "garbage": None,
    }
    rows = spark.createDataFrame([(k,) for k in texts], "s string").select("s", request_time("s").alias("t")).collect()
    for r in rows:
        expected = texts[r.s]
        got = None if r.t is None else r.t.replace(tzinfo=None)
        assert got == expected, r.s


def test_align_truncates_toward_zero(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 11, 43),), (datetime(2019, 12, 31, 23, 0),)], "t timestamp")
    rows = df.select(align_to_period(F.col("t"), 86400).alias("d"), align_to_period(F.col("t"), 3600).alias("h")).collect()
    assert rows[0].d == datetime(2024, 1, 2) and rows[0].h == datetime(2024, 1, 2, 11)
    # Before the origin, truncation toward zero snaps forward.
    assert rows[1].d == datetime(2020, 1, 1)


def test_day_grid_weeks_start_on_wednesday(spark):
    df = spark.createDataFrame([(datetime(2025, 2, 1, 5),)], "t timestamp")
    week = df.select(align_to_period(F.col("t"), 7 * 86400)).first()[0]
    assert week == datetime(2025, 1, 29) and week.weekday() == 2
