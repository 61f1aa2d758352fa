"""Crediting requests and objects to workspaces.

Each rule is a prefix match of a workspace name against text.  Rather than a
``LIKE`` join (a nested loop), each row proposes candidate names - the text
cut at every distinct workspace-name length - and an equi-join on the
workspace set keeps the real ones.  Workspace names contain no ``/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import pinned
from meterline.operators import checks_sql as _sql
from meterline.operators.workspaces import workspace_lookup

def _empty() -> Column:
    return F.array().cast("array<string>")

RULE_KEY = "key"
RULE_URI = "uri"


def key_candidate(key: Column) -> Column:
    """The only workspace a key can belong to: the text before its first ``/``."""
    return F.when(F.instr(key, "/") > 0, F.substring_index(key, "/", 1))


def _lengths(lengths: list[int]) -> Column:
    return F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")


def uri_candidates(uri: Column, lengths: list[int], strict: bool = False) -> Column:
    """Distinct names that follow ``prefix=`` in a request URI.

    A name qualifies when a ``/`` occurs anywhere after it (so the ``/`` of
    ``HTTP/1.1`` counts).  ``strict`` also wants the name followed directly by
    ``/`` or ``%2F`` (any hex case).
    """
    tails = F.regexp_extract_all(uri, F.lit("(?s)prefix=(?=(.*))"), 1)

    def names(tail: Column) -> Column:
        def fits(n: Column) -> Column:
            after = F.substring(tail, n + 1, 1 << 30)
            follows = F.instr(after, "/") > 0
            if strict:
                follows &= (F.substring(after, 1, 1) == "/") | (F.upper(F.substring(after, 1, 3)) == "%2F")
            return (F.length(tail) > n) & (F.instr(F.substring(tail, F.lit(1), n), "/") == 0) & follows

        return F.transform(F.filter(_lengths(lengths), fits), lambda n: F.substring(tail, F.lit(1), n))

    found = F.array_distinct(F.flatten(F.transform(tails, names)))
    return F.when(F.instr(uri, "prefix=") > 0, found).otherwise(_empty())


def _matches(by_key: Column, by_uri: Column) -> Column:
    """Per row: the distinct candidate names with the rules that propose them."""
    names = F.array_distinct(F.concat(F.when(by_key.isNotNull(), F.array(by_key)).otherwise(_empty()), by_uri))
    return F.transform(names, lambda c: F.struct(
        c.alias("workspace"),
        c.eqNullSafe(by_key).alias("by_key"),
        F.array_contains(by_uri, c).alias("by_uri"),
    ))


def credit_requests(logs: DataFrame, workspaces: DataFrame, lengths: list[int], strict: bool = False,
                    key: str = "key", uri: str = "request_uri") -> DataFrame:
    """One row per (log row, workspace credited with it), plus ``by_key`` and ``by_uri``.

    ``by_key``: the key starts with the name and ``/``.  ``by_uri``: the URI
    lists the name after ``prefix=`` (see :func:`uri_candidates`).  A row
    matched by both rules for one workspace appears once with both flags, so
    callers decide whether it counts once or twice.
    """
    staged = pinned(logs, logs.columns, {"__by_key": key_candidate(F.col(key)),
                                         "__by_uri": uri_candidates(F.col(uri), lengths, strict)})
    exploded = staged.select(*logs.columns, F.explode(_matches(F.col("__by_key"), F.col("__by_uri"))).alias("__m"))
    flat = exploded.select(
        *[c for c in logs.columns],
        F.col("__m.workspace").alias("workspace"),
        F.col("__m.by_key").alias("by_key"),
        F.col("__m.by_uri").alias("by_uri"),
    )
    return flat.join(workspace_lookup(workspaces), "workspace")


def attribute_by_key(logs: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Rows whose key starts with a workspace name plus ``/``, with that workspace."""
    with_cand = logs.withColumn("workspace", key_candidate(F.col("key")))
    return with_cand.join(workspace_lookup(workspaces), "workspace")


def attribute_list_calls(logs: DataFrame, workspaces: DataFrame, lengths: list[int], strict: bool = False) -> DataFrame:
    """Rows credited by the URI rule, once per (row, workspace)."""
    exploded = logs.select("*", F.explode(uri_candidates(F.col("request_uri"), lengths, strict)).alias("workspace"))
    return exploded.join(workspace_lookup(workspaces), "workspace")


def attributed_requests(credited: DataFrame) -> DataFrame:
    """The bag of credits with a ``rule`` column: a row matched by both rules appears twice.

    ``bytessent`` is null on ``uri`` rows, which are never billed for transfer.
    """
    rules = F.filter(
        F.array(F.when(F.col("by_key"), F.lit(RULE_KEY)), F.when(F.col("by_uri"), F.lit(RULE_URI))),
        lambda r: r.isNotNull(),
    )
    bag = credited.select("*", F.explode(rules).alias("rule"))
    return bag.withColumn("bytessent", F.when(F.col("rule") == RULE_KEY, F.col("bytessent")))


def object_candidates(key: Column, lengths: list[int], strict: bool = False) -> Column:
    """Names an object key can be stored under.

    By default any workspace name the key starts with (no ``/`` needed); with
    ``strict`` only the folder before the first ``/``.
    """
    if strict:
        return F.when(F.instr(key, "/") > 0, F.array(F.substring_index(key, "/", 1))).otherwise(_empty())

    def fits(n: Column) -> Column:
        head = F.substring(key, F.lit(1), n)
        return (F.length(key) >= n) & (F.instr(head, "/") == 0)

    return F.transform(F.filter(_lengths(lengths), fits), lambda n: F.substring(key, F.lit(1), n))


def attribute_objects(objects: DataFrame, workspaces: DataFrame, lengths: list[int], strict: bool = False) -> DataFrame:
    """One row per (object, workspace it is stored under); an object may count for several."""
    exploded = objects.select("*", F.explode(object_candidates(F.col("key"), lengths, strict)).alias("workspace"))
    return exploded.join(workspace_lookup(workspaces), "workspace")

# What attribute_by_key returns, in DuckDB SQL.
ATTRIBUTE_BY_KEY_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.LOGS_CTE) + (
    "SELECT w.workspace, l.requestid, l.requestdatetime, l.key, l.remoteip, l.bytessent, l.log_date "
    "FROM logs l JOIN workspaces w ON starts_with(l.key, w.workspace || '/')")

# What attribute_list_calls returns, in DuckDB SQL.
ATTRIBUTE_LIST_CALLS_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.LOGS_CTE, _sql.CREDITS_CTE) + (
    "SELECT workspace, requestid, requestdatetime, request_uri, log_date FROM uri_credits")

# What assign_periods returns, in DuckDB SQL.
ASSIGN_PERIODS_SQL = _sql.BILLING_CTES + (
    "SELECT workspace, rule, requestid, request_ts, remoteip, bytessent, log_date, interval_start, interval_end "
    "FROM placed")

# What attribute_objects returns, in DuckDB SQL.
ATTRIBUTE_OBJECTS_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE) + (
    "SELECT DISTINCT w.workspace, o.key, o.size FROM (SELECT DISTINCT * FROM object_inventory "
    "WHERE bucket = 'tenant-stores-prod' AND snapshot_time = (SELECT max(snapshot_time) FROM object_inventory)) o "
    "JOIN workspaces w ON starts_with(o.key, w.workspace)")
