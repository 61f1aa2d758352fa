"""Usage per workspace and period: API calls and transfer by egress class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.units import bytes_to_gib
from meterline.operators import checks_sql as _sql
from meterline.operators.periods import Periods, billing_grid
from meterline.settings import SKU_API_CALLS, TRANSFER_SKUS

PERIOD_KEY = ["workspace", "interval_start", "interval_end"]


def call_weight(strict: bool):
    """Calls a credited row adds: one per matching rule, or one per row and workspace when strict."""
    if strict:
        return F.lit(1).cast("long")
    return F.col("by_key").cast("long") + F.col("by_uri").cast("long")


def usage_totals(metered: DataFrame, strict: bool = False) -> DataFrame:
    """Calls and key-rule bytes per workspace, period and remote address, in one aggregation.

    ``metered`` holds credited rows already placed in periods.  Key-rule rows
    group by their ``remoteip`` (``via_key``); other rows only add calls.
    Partial aggregation runs before the shuffle, so a hot workspace or address
    costs one row per task, not one per request.
    """
    rows = metered.select(
        *PERIOD_KEY,
        F.col("by_key").alias("via_key"),
        F.when(F.col("by_key"), F.col("remoteip")).alias("remoteip"),
        call_weight(strict).alias("calls"),
        F.when(F.col("by_key"), F.coalesce(F.col("bytessent"), F.lit(0))).alias("bytes"),
    )
    return rows.groupBy(*PERIOD_KEY, "via_key", "remoteip").agg(
        F.sum("calls").alias("calls"), F.sum("bytes").alias("bytes"))


def api_call_counts(totals: DataFrame) -> DataFrame:
    """Calls per workspace and period, for pairs with requests."""
    return totals.groupBy(*PERIOD_KEY).agg(F.sum("calls").cast("long").alias("total_api_calls"))


def transfer_by_ip(totals: DataFrame) -> DataFrame:
    """Bytes per workspace, period and remote address for key-credited requests (``-`` included)."""
    return totals.where(F.col("via_key")).select(
        *PERIOD_KEY, "remoteip", F.col("bytes").cast("long").alias("bytes"),
        (F.col("bytes") / F.lit(float(1 << 30))).alias("total_gb_transferred"))


def billable_transfers(by_ip: DataFrame, classifier) -> DataFrame:
    """Transfer rows that can be billed: not ``-`` (CDN, billed elsewhere), not null, an address."""
    billable = by_ip.where(F.col("remoteip").isNotNull() & (F.col("remoteip") != "-"))
    classified = classifier.classify(billable, "remoteip")
    return classified.where(F.col("egress_class").isNotNull())


def _sku_of(egress_class):
    expr = None
    for cls, sku in TRANSFER_SKUS.items():
        expr = (F.when(egress_class == cls, F.lit(sku)) if expr is None else expr.when(egress_class == cls, F.lit(sku)))
    return expr


def transfer_by_sku(billable: DataFrame) -> DataFrame:
    """Summed bytes per egress class as its transfer SKU, in GiB rounded once after summing."""
    sums = billable.groupBy(*PERIOD_KEY, "egress_class").agg(F.sum("bytes").cast("long").alias("bytes"))
    return sums.select(*PERIOD_KEY, _sku_of(F.col("egress_class")).alias("sku"), "bytes",
                       bytes_to_gib(F.col("bytes")).alias("quantity"))


def usage_by_sku(calls: DataFrame, transfer: DataFrame) -> DataFrame:
    """Call counts and transfer totals stacked as ``(workspace, period, sku, quantity)``."""
    call_rows = calls.select(*PERIOD_KEY, F.lit(SKU_API_CALLS).alias("sku"),
                             F.col("total_api_calls").cast("double").alias("quantity"))
    return call_rows.unionByName(transfer.select(*PERIOD_KEY, "sku", "quantity"))


def zero_fill_usage(calls: DataFrame, workspaces: DataFrame, periods: Periods, bucket: str) -> DataFrame:
    """Calls for every row of the billing grid, zero where there were none.

    ``calls`` has one row per workspace and period with calls.  They are
    gathered by workspace before the periods are laid out, so no shuffle or
    aggregate has to hold the grid, which is much larger than either side.
    """
    count = F.struct(periods.number_col(F.col("interval_start")).alias("k"), F.col("total_api_calls").alias("n"))
    rows = calls.select("workspace", count.alias("counted")).unionByName(
        workspaces.select("workspace", F.lit(None).cast("struct<k: int, n: bigint>").alias("counted")))
    gathered = rows.groupBy("workspace").agg(F.collect_list("counted").alias("counted"))
    return billing_grid(gathered, periods, bucket, "counted").select(*PERIOD_KEY, F.col("n").alias("total_api_calls"))


def count_calls(metered: DataFrame, strict: bool = False) -> DataFrame:
    """Calls per workspace and period for pairs with at least one credited row."""
    return metered.groupBy(*PERIOD_KEY).agg(F.sum(call_weight(strict)).cast("long").alias("total_api_calls"))

# What api_call_counts returns, in DuckDB SQL.
API_CALL_COUNTS_SQL = _sql.BILLING_CTES + (
    "SELECT workspace, interval_start, interval_end, CAST(count(*) AS BIGINT) AS total_api_calls "
    "FROM placed GROUP BY ALL")

# What zero_fill_usage returns, in DuckDB SQL.
ZERO_FILL_USAGE_SQL = _sql.BILLING_CTES + (
    ", counts AS (SELECT workspace, interval_start, count(*) AS n FROM placed GROUP BY ALL) "
    "SELECT w.workspace, p.interval_start, p.interval_end, CAST(coalesce(c.n, 0) AS BIGINT) AS total_api_calls "
    "FROM workspaces w CROSS JOIN periods p LEFT JOIN counts c "
    "ON c.workspace = w.workspace AND c.interval_start = p.interval_start")

# What transfer_by_ip returns, in DuckDB SQL.
TRANSFER_BY_IP_SQL = _sql.BILLING_CTES + (
    "SELECT workspace, interval_start, interval_end, remoteip, "
    "CAST(coalesce(sum(bytessent), 0) AS BIGINT) AS bytes, "
    "coalesce(sum(bytessent), 0) / 1073741824.0 AS total_gb_transferred "
    "FROM placed WHERE rule = 'key' GROUP BY ALL")

# What cdn_excluded_transfer returns, in DuckDB SQL.
CDN_EXCLUDED_TRANSFER_SQL = _sql.BILLING_CTES + (
    "SELECT workspace, interval_start, CAST(count(*) AS BIGINT) AS n_requests, "
    "CAST(coalesce(sum(bytessent), 0) AS BIGINT) AS bytes "
    "FROM placed WHERE rule = 'key' AND remoteip = '-' GROUP BY ALL")
