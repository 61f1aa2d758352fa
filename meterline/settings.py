"""Deployment settings and the fixed values of the metering model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Billing SKUs, one per metered quantity.
SKU_API_CALLS = "AWS-S3-API-CALLS"
SKU_TRANSFER_REGION = "AWS-S3-DATA-TRANSFER-OUT-REGION"
SKU_TRANSFER_INTERREGION = "AWS-S3-DATA-TRANSFER-OUT-INTERREGION"
SKU_TRANSFER_INTERNET = "AWS-S3-DATA-TRANSFER-OUT-INTERNET"
SKU_STORAGE = "AWS-S3-STORAGE"

# Egress classes and the transfer SKU each one is billed under.
EGRESS_REGION = "REGION"
EGRESS_INTERREGION = "INTERREGION"
EGRESS_INTERNET = "INTERNET"
TRANSFER_SKUS = {
    EGRESS_REGION: SKU_TRANSFER_REGION,
    EGRESS_INTERREGION: SKU_TRANSFER_INTERREGION,
    EGRESS_INTERNET: SKU_TRANSFER_INTERNET,
}

# RFC 4122 DNS namespace, the namespace of every event and sample id.
UUID_NAMESPACE_DNS_HEX = "6ba7b8109dad11d180b400c04fd430c8"

# Origin of the period grid: 2020-01-01T00:00:00Z.
GRID_ORIGIN = datetime(2020, 1, 1, tzinfo=timezone.utc)

# One GiB; quantities are reported in GiB rounded to six decimals.
BYTES_PER_GIB = 1 << 30
GIB_DECIMALS = 6

# Text for "no value" in access-log string fields.
LOG_NO_VALUE = "-"


def utc(text_or_dt) -> datetime:
    """An aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(text_or_dt, str):
        text_or_dt = datetime.fromisoformat(text_or_dt.replace("Z", "+00:00"))
    if text_or_dt.tzinfo is None:
        return text_or_dt.replace(tzinfo=timezone.utc)
    return text_or_dt.astimezone(timezone.utc)


@dataclass(frozen=True)
class MeteringSettings:
    """What a metering run needs to know about its deployment.

    ``bucket`` and ``name_prefix`` pick the workspace-store access points;
    ``home_region`` decides which egress is same-region.  ``since`` and
    ``as_of`` bound the periods to bill: periods start at ``since`` aligned to
    the grid and are billed once they ended more than ``delay`` before
    ``as_of``.
    """

    bucket: str = "tenant-stores-prod"
    name_prefix: str = "tsp-prod-7q2m9x-"
    home_region: str = "eu-west-2"
    period: timedelta = timedelta(days=1)
    delay: timedelta = timedelta(hours=3)
    since: datetime = datetime(2025, 2, 1, tzinfo=timezone.utc)
    as_of: datetime = datetime(2025, 3, 1, 4, tzinfo=timezone.utc)
    backfill_periods: int = 3

    @property
    def period_seconds(self) -> int:
        seconds = self.period.total_seconds()
        if seconds != int(seconds) or seconds <= 0:
            raise ValueError("the period must be a whole, positive number of seconds")
        return int(seconds)
