"""Late deliveries per period, worked out by hand."""

from datetime import datetime, timedelta, timezone

from meterline import jobs
from meterline.operators.periods import Periods
from meterline.plans.audits import late_delivery_share


def at(hour, minute=0):
    return datetime(2025, 2, 1, hour, minute, tzinfo=timezone.utc)


def test_a_line_on_the_allowance_is_not_late(spark):
    rows = [
        (at(0, 59), at(4)),
        (at(0, 59), at(4, 1)),
        (at(1), at(5)),  # on the hour: belongs to the hour that it starts
        (at(9), at(20)),  # after the last period
        (None, at(20)),
    ]
    logs = spark.createDataFrame(rows, "request_ts timestamp, delivered_at timestamp")
    shares = late_delivery_share(logs, Periods(at(0), timedelta(hours=1), 3), timedelta(hours=3))
    got = [(r.n_lines, r.n_late, r.late_share) for r in shares.orderBy("interval_start").collect()]
    assert got == [(2, 1, 0.5), (1, 0, 0.0), (0, 0, 0.0)]


def test_hours_add_up_to_the_lines_of_the_days(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    hours = jobs.hourly_late_delivery_share(spark, folder).collect()
    assert len(hours) == 672
    assert sum(r.n_lines for r in hours) == sum(r.n_lines for r in jobs.late_delivery_share(spark, folder).collect())
