"""Billing periods on the fixed grid, and the workspace x period billing grid."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.timefmt import MICROS_PER_SECOND, micros
from meterline.operators import checks_sql as _sql
from meterline.settings import GRID_ORIGIN, utc


@dataclass(frozen=True)
class Periods:
    """``count`` consecutive periods of ``length`` starting at ``first``.

    Periods are described by arithmetic, not stored: a request finds its
    period by division, so assigning rows to periods needs no join.
    """

    first: datetime
    length: timedelta
    count: int

    @property
    def length_micros(self) -> int:
        return int(self.length.total_seconds()) * MICROS_PER_SECOND

    @property
    def first_micros(self) -> int:
        return micros(self.first)

    def start(self, k: int) -> datetime:
        return self.first + k * self.length

    def starts(self) -> list[datetime]:
        return [self.start(k) for k in range(self.count)]

    @property
    def end(self) -> datetime:
        return self.start(self.count)

    def start_days(self) -> list:
        """The UTC dates on which the periods start (the days their events are filed under)."""
        return sorted({s.date() for s in self.starts()})

    def start_col(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.first_micros) + k.cast("long") * F.lit(self.length_micros))

    def number_col(self, start: Column) -> Column:
        """The number of the period that starts at ``start``, as an int."""
        return ((F.unix_micros(start) - F.lit(self.first_micros)) / F.lit(self.length_micros)).cast("int")

    def frame(self, spark: SparkSession) -> DataFrame:
        """The periods as rows ``(interval_start, interval_end)``."""
        k = F.col("id")
        return spark.range(self.count).select(
            self.start_col(k).alias("interval_start"), self.start_col(k + 1).alias("interval_end"))


def align_start(since: datetime, period: timedelta, origin: datetime = GRID_ORIGIN) -> datetime:
    """``since`` snapped to the grid; truncation toward zero, as the schedule does."""
    step = int(period.total_seconds())
    offset = int((utc(since) - origin).total_seconds())
    steps = int(offset / step) if offset >= 0 else -int(-offset // step)
    return origin + timedelta(seconds=steps * step)


def billing_periods(since: datetime, as_of: datetime, period: timedelta = timedelta(days=1),
                    delay: timedelta = timedelta(hours=3), origin: datetime = GRID_ORIGIN) -> Periods:
    """Consecutive periods from aligned ``since`` that ended strictly before ``as_of - delay``."""
    first = align_start(since, period, origin)
    cutoff = utc(as_of) - delay
    span = (cutoff - first).total_seconds() / period.total_seconds()
    count = max(0, math.ceil(span) - 1)
    return Periods(first, period, count)


def billing_grid(workspaces: DataFrame, periods: Periods, bucket: str, counted: str | None = None) -> DataFrame:
    """Every workspace paired with every period; empty if either side is.

    Built by exploding the period numbers on each workspace row, so no join.
    ``counted`` names an array column of ``(k, n)``, a count for some period
    numbers; each pair then has its ``n`` too, zero for the other periods.
    """
    if periods.count == 0:
        numbers = F.array().cast("array<int>")
    else:
        numbers = F.sequence(F.lit(0), F.lit(periods.count - 1))
    known = F.col(counted) if counted else F.array().cast("array<struct<k: int, n: bigint>>")
    others = F.transform(F.array_except(numbers, known["k"]),
                         lambda k: F.struct(k.alias("k"), F.lit(0).cast("long").alias("n")))
    expanded = workspaces.select("workspace", F.inline(F.concat(known, others)).alias("__k", "n"))
    return expanded.select(
        "workspace",
        F.lit(bucket).alias("bucket_name"),
        periods.start_col(F.col("__k")).alias("interval_start"),
        periods.start_col(F.col("__k") + 1).alias("interval_end"),
        *(["n"] if counted else []),
    )


def period_numbers(ts: Column, log_date: Column | None, periods: Periods, closed: bool = True) -> Column:
    """Array of the numbers of the periods that hold ``ts``.

    ``closed`` periods include their end, so an instant on a boundary is in
    two periods.  With ``log_date`` a period also needs the row filed between
    the UTC dates of its start and end (its day folders).  Null ``ts`` gives
    an empty array.
    """
    offset = F.unix_micros(ts) - F.lit(periods.first_micros)
    k = F.floor(offset / F.lit(periods.length_micros)).cast("long")
    on_boundary = (offset % F.lit(periods.length_micros)) == 0
    candidates = F.array(k, F.when(on_boundary, k - 1)) if closed else F.array(k)

    def keep(n: Column) -> Column:
        ok = n.isNotNull() & (n >= 0) & (n < periods.count)
        if log_date is not None:
            ok = ok & log_date.between(F.to_date(periods.start_col(n)), F.to_date(periods.start_col(n + 1)))
        return ok

    return F.filter(candidates, keep)


def assign_periods(rows: DataFrame, periods: Periods, ts: str = "request_ts", log_date: str | None = "log_date",
                   closed: bool = True) -> DataFrame:
    """One row per (input row, period holding it), adding ``interval_start`` and ``interval_end``."""
    folder = F.col(log_date) if log_date else None
    nums = F.when(F.col(ts).isNull(), F.array().cast("array<long>")).otherwise(
        period_numbers(F.col(ts), folder, periods, closed))
    exploded = rows.select("*", F.explode(nums).alias("__k"))
    return exploded.withColumn("interval_start", periods.start_col(F.col("__k"))).withColumn(
        "interval_end", periods.start_col(F.col("__k") + 1)).drop("__k")

# What billing_grid returns for the daily periods, in DuckDB SQL.
BILLING_GRID_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.PERIODS_CTE) + (
    "SELECT w.workspace, 'tenant-stores-prod' AS bucket_name, p.interval_start, p.interval_end "
    "FROM workspaces w, periods p")
