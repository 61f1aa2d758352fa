"""Audits and validations over logs, ledger and the two rule sets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.attribution import key_candidate, uri_candidates
from meterline.operators.periods import Periods, assign_periods
from meterline.operators.workspaces import name_lengths, workspace_lookup

EVENT_KEY = ["workspace", "event_start", "sku"]


def billing_mode_differences(default_events: DataFrame, strict_events: DataFrame) -> DataFrame:
    """Events whose quantity differs between the two rule sets, or that one of them lacks."""
    a = default_events.select(*EVENT_KEY, F.col("quantity").alias("default_quantity"))
    b = strict_events.select(*EVENT_KEY, F.col("quantity").alias("strict_quantity"))
    both = a.join(b, EVENT_KEY, "full_outer")
    return both.where(~F.col("default_quantity").eqNullSafe(F.col("strict_quantity")))


def shared_prefix_overcount(logs: DataFrame, workspaces: DataFrame, periods: Periods) -> DataFrame:
    """List calls credited to a workspace only because its name is a prefix of another name.

    Per (workspace, period): URI-rule matches, those where the name is also
    followed directly by ``/`` or ``%2F``, and the difference where non-zero.
    """
    lengths = name_lengths(workspaces)
    placed = assign_periods(logs, periods)
    loose = uri_candidates(F.col("request_uri"), lengths)
    strict = uri_candidates(F.col("request_uri"), lengths, strict=True)
    exploded = placed.select("interval_start", F.explode(loose).alias("workspace"),
                             strict.alias("__strict"))
    credited = exploded.join(workspace_lookup(workspaces), "workspace")
    counts = credited.groupBy("workspace", "interval_start").agg(
        F.count("*").alias("uri_matches"),
        F.sum(F.array_contains("__strict", F.col("workspace")).cast("long")).alias("strict_uri_matches"))
    return counts.withColumn("overcount", F.col("uri_matches") - F.col("strict_uri_matches")).where(
        F.col("overcount") != 0)


def missed_late_requests(credited_by_time: DataFrame) -> DataFrame:
    """Matches in a period's time range but filed outside its day folders, never billed.

    ``credited_by_time`` holds credited rows placed in periods by time alone.
    """
    outside = ~F.col("log_date").between(F.to_date("interval_start"), F.to_date("interval_end"))
    weight = F.col("by_key").cast("long") + F.col("by_uri").cast("long")
    return credited_by_time.where(outside).groupBy("workspace", "interval_start").agg(
        F.sum(weight).alias("missed_calls"))


def repeated_log_records(lines: DataFrame) -> DataFrame:
    """Non-empty line texts that occur more than once, with copies and distinct files.

    A first pass groups only 64-bit hashes; the full texts of the few repeated
    hashes are grouped exactly in a second pass, so long lines are shuffled
    only when they repeat.
    """
    rows = lines.where(F.length("line") > 0).select("file_name", "line", F.xxhash64("line").alias("__h"))
    repeated = rows.groupBy("__h").count().where(F.col("count") > 1).select("__h")
    candidates = rows.join(repeated, "__h", "left_semi")
    return candidates.groupBy("line").agg(
        F.count("*").alias("copies"), F.count_distinct("file_name").alias("files")).where(F.col("copies") > 1)


def unattributed_requests(logs: DataFrame, workspaces: DataFrame, strict: bool = False) -> DataFrame:
    """Per folder day, rows credited to no workspace by either rule, and their bytes.

    Rows of a workspace's key drop out first.  Of the rest, only requests that
    list a name are told apart by URI; all others of a day are one group.
    """
    names = uri_candidates(F.col("request_uri"), name_lengths(workspaces), strict)
    lookup = workspace_lookup(workspaces)
    rest = logs.where(F.col("requestid").isNotNull()).join(
        lookup, key_candidate(F.col("key")) == lookup["workspace"], "left_anti")
    groups = rest.groupBy("log_date", F.when(F.size(names) > 0, F.col("request_uri")).alias("request_uri")).agg(
        F.count("*").alias("n_rows"), F.sum("bytessent").alias("bytes"))
    listed = groups.select("log_date", "request_uri", "n_rows", "bytes", F.explode_outer(names).alias("workspace"))
    known = listed.join(lookup.withColumn("known", F.lit(True)), "workspace", "left")
    unmatched = known.groupBy("log_date", "request_uri").agg(
        F.first("n_rows").alias("n_rows"), F.first("bytes").alias("bytes"), F.max("known").alias("known")
    ).where(F.col("known").isNull())
    return unmatched.groupBy("log_date").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


def late_delivery_share(logs: DataFrame, periods: Periods, allowance: timedelta) -> DataFrame:
    """Per period, the lines delivered after end + allowance and their share of the period.

    Each line is placed by request time alone in the one half-open period that
    holds it; every period gets a row, 0.0 where it has no lines.
    """
    placed = assign_periods(logs.where(F.col("request_ts").isNotNull()), periods, log_date=None, closed=False)
    late = F.col("delivered_at") > F.col("interval_end") + F.expr(
        f"INTERVAL {int(allowance.total_seconds())} SECONDS")
    counts = placed.groupBy("interval_start").agg(
        F.count("*").alias("n_lines"), F.sum(late.cast("long")).alias("n_late"))
    every = periods.frame(logs.sparkSession).select(
        "interval_start", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_late"))
    totals = counts.unionByName(every).groupBy("interval_start").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.sum("n_late").cast("long").alias("n_late"))
    return totals.withColumn(
        "late_share", F.when(F.col("n_lines") == 0, F.lit(0.0)).otherwise(F.col("n_late") / F.col("n_lines")))


def cdn_excluded_transfer(metered: DataFrame) -> DataFrame:
    """Key-credited requests to the ``-`` address (CDN) per workspace and period, and their bytes."""
    cdn = metered.where(F.col("by_key") & (F.col("remoteip") == "-"))
    return cdn.groupBy("workspace", "interval_start").agg(
        F.count("*").alias("n_requests"), F.coalesce(F.sum("bytessent"), F.lit(0)).cast("long").alias("bytes"))
