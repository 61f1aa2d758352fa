"""Unit conversions for billed quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.settings import BYTES_PER_GIB, GIB_DECIMALS


def bytes_to_gib(total_bytes: Column) -> Column:
    """GiB (2^30 bytes) rounded to six decimals, ties to even.

    Round once, after summing integer bytes: 8 MiB is 0.007812.
    """
    return F.bround(total_bytes.cast("double") / F.lit(float(BYTES_PER_GIB)), GIB_DECIMALS)
