"""Access billing: logs to billing events for every workspace and closed period.

The plan is one scan of the logs for all workspaces and periods:

    logs -> day folders -> periods by arithmetic -> credit (candidate equi-join)
         -> one aggregate per (workspace, period, address)
         -> calls per pair, with the grid's zeros | transfer: classify addresses, sum per class
         -> billing events
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.attribution import credit_requests
from meterline.operators.egress import EgressClassifier, classifier_for
from meterline.operators.events import format_billing_events
from meterline.operators.periods import Periods, assign_periods
from meterline.operators.usage import (
    api_call_counts, billable_transfers, transfer_by_ip, transfer_by_sku, usage_by_sku, usage_totals,
    zero_fill_usage,
)
from meterline.operators.workspaces import name_lengths
from meterline.session import shared_dir
from meterline.settings import MeteringSettings
from meterline.sources.access_logs import lines_in_day_folders, parse_access_logs

METERED_LOG_COLUMNS = ["key", "request_uri", "remoteip", "bytessent", "request_ts", "log_date"]


@dataclass(frozen=True)
class BillingRules:
    """Rule switches: ``strict`` corrects the default rules; ``holdback`` drops lines
    delivered more than that long after their period ended."""

    strict: bool = False
    holdback: timedelta | None = None


def lines_for(lines: DataFrame, periods: Periods) -> DataFrame:
    """Raw lines from the day folders the periods read."""
    return lines_in_day_folders(lines, periods.first, periods.end) if periods.count else lines.limit(0)


def parsed_lines_for(lines: DataFrame, periods: Periods, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed log rows from the day folders the periods read, and only the metered columns."""
    return parse_access_logs(lines_for(lines, periods), keep=extra).select(*extra, *METERED_LOG_COLUMNS)


def metered_requests(logs: DataFrame, workspaces: DataFrame, periods: Periods, rules: BillingRules,
                     lengths: list[int] | None = None) -> DataFrame:
    """Credited log rows placed in every period that holds them (closed unless strict)."""
    lengths = name_lengths(workspaces) if lengths is None else lengths
    placed = assign_periods(logs, periods, closed=not rules.strict)
    if rules.holdback is not None:
        placed = placed.where(F.col("delivered_at") <= F.col("interval_end") + F.expr(
            f"INTERVAL {int(rules.holdback.total_seconds())} SECONDS"))
    return credit_requests(placed, workspaces, lengths, strict=rules.strict)


@dataclass
class Usage:
    """The intermediate results of one billing plan, for reports that need them."""

    totals: DataFrame
    calls: DataFrame
    transfer: DataFrame
    usage: DataFrame


def usage_from_totals(totals: DataFrame, classifier: EgressClassifier,
                      fill: Callable[[DataFrame], DataFrame] = lambda calls: calls) -> Usage:
    """Calls and transfer per SKU from per-address totals; ``fill`` may add pairs without calls."""
    calls = fill(api_call_counts(totals))
    transfer = transfer_by_sku(billable_transfers(transfer_by_ip(totals), classifier))
    return Usage(totals, calls, transfer, usage_by_sku(calls, transfer))


def usage_from_logs(logs: DataFrame, workspaces: DataFrame, ip_ranges: DataFrame, periods: Periods,
                    settings: MeteringSettings, rules: BillingRules = BillingRules()) -> Usage:
    metered = metered_requests(logs, workspaces, periods, rules)
    # The aggregate feeds both the call and the transfer branch; checkpoint it
    # so the logs are scanned once and a lost executor does not rescan them.
    shared_dir(logs.sparkSession)
    totals = usage_totals(metered, strict=rules.strict).checkpoint()
    return usage_from_totals(totals, classifier_for(ip_ranges, settings.home_region),
                             lambda calls: zero_fill_usage(calls, workspaces, periods, settings.bucket))


def billing_events_from_logs(logs: DataFrame, workspaces: DataFrame, ip_ranges: DataFrame, periods: Periods,
                             settings: MeteringSettings, rules: BillingRules = BillingRules()) -> DataFrame:
    """Billing events from a typed log table (``log_date`` is the folder day)."""
    return format_billing_events(usage_from_logs(logs, workspaces, ip_ranges, periods, settings, rules).usage)


def access_billing_events(lines: DataFrame, workspaces: DataFrame, ip_ranges: DataFrame, periods: Periods,
                          settings: MeteringSettings, rules: BillingRules = BillingRules()) -> DataFrame:
    """Billing events from raw log lines: a call event per workspace and period (zero
    included) and one transfer event per egress class found."""
    extra = ("delivered_at",) if rules.holdback is not None else ()
    logs = parsed_lines_for(lines, periods, extra)
    return billing_events_from_logs(logs, workspaces, ip_ranges, periods, settings, rules)
