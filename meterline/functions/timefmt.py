"""Time expressions: request-time parsing, grid alignment and ISO text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.settings import GRID_ORIGIN

# Layout of the request time in an access-log line, without brackets.
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

MICROS_PER_SECOND = 1_000_000


def micros(dt: datetime) -> int:
    """Microseconds since the Unix epoch of an aware datetime."""
    delta = dt - datetime(1970, 1, 1, tzinfo=dt.tzinfo)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def request_time(col: Column | str) -> Column:
    """The UTC instant of ``dd/MMM/yyyy:HH:mm:ss Z`` text; null if it is no real time."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col,
                              F.lit(REQUEST_TIME_FORMAT))


def align_to_period(ts: Column, period_seconds: int, origin: datetime = GRID_ORIGIN) -> Column:
    """Snap ``ts`` to the grid of ``period_seconds`` starting at ``origin``.

    Truncates toward zero, so an instant before the origin snaps forward to
    the next grid point, as the billing schedule does.
    """
    step = period_seconds * MICROS_PER_SECOND
    offset = F.unix_micros(ts) - F.lit(micros(origin))
    steps = F.when(offset >= 0, F.floor(offset / step)).otherwise(F.ceil(offset / step))
    return F.timestamp_micros(F.lit(micros(origin)) + steps.cast("long") * F.lit(step))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a UTC instant: ``+00:00`` offset, six fraction digits if non-zero.

    Needs the session time zone to be UTC (see :func:`meterline.session.use_utc`).
    """
    has_fraction = (F.unix_micros(ts) % MICROS_PER_SECOND) != 0
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        has_fraction, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx"))
