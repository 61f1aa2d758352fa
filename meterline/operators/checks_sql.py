"""Shared parts of the DuckDB SQL that states what the operators compute.

The SQL uses the plain predicates of the billing rules - ``starts_with`` and
``instr`` joins, ``BETWEEN`` periods - so it checks the equi-join rewrites
independently.  Tables are views named as the tables; settings are the
defaults of :class:`~meterline.settings.MeteringSettings`.
"""

from __future__ import annotations

from meterline.schemas import ACCESS_LOG_COLUMNS, LONG_COLUMNS
from meterline.settings import MeteringSettings
from meterline.functions.ip import IPV4_PATTERN
from meterline.sources.access_logs import LINE_PATTERN

_S = MeteringSettings()
_IPV4 = IPV4_PATTERN.strip("^$")
_N = len(_S.name_prefix)

# Every access point of the listing.
ACCESS_POINTS_CTE = "access_points AS (SELECT page_id, unnest(access_points, recursive := true) FROM access_point_pages)"

# Workspace-store access points with their workspace names.
STORES_CTE = f"""stores AS (
  SELECT name, bucket, replace(substr(name, {_N + 1}), '-s3', '') AS workspace
  FROM access_points
  WHERE bucket = '{_S.bucket}' AND lower(substr(name, 1, {_N})) = '{_S.name_prefix}')"""

# The workspace set W.
WORKSPACES_CTE = "workspaces AS (SELECT DISTINCT workspace FROM stores)"

# The 28 daily periods from 2025-02-01.
PERIODS_CTE = """periods AS (
  SELECT TIMESTAMP '2025-02-01' + k * INTERVAL 1 DAY AS interval_start,
         TIMESTAMP '2025-02-01' + (k + 1) * INTERVAL 1 DAY AS interval_end
  FROM range(28) t(k))"""

# Log rows with their request time in UTC.
LOGS_CTE = """logs AS (
  SELECT *, timezone('UTC', try_strptime(requestdatetime, '%d/%b/%Y:%H:%M:%S %z')) AS request_ts
  FROM access_logs)"""

# Credits by the key rule and by the list-call rule.
CREDITS_CTE = """key_credits AS (
  SELECT w.workspace, 'key' AS rule, l.* FROM logs l JOIN workspaces w ON starts_with(l.key, w.workspace || '/')),
uri_credits AS (
  SELECT w.workspace, 'uri' AS rule, l.* FROM logs l JOIN workspaces w
    ON instr(l.request_uri, 'prefix=' || w.workspace) > 0
   AND instr(substr(l.request_uri, instr(l.request_uri, 'prefix=' || w.workspace)
                    + length('prefix=' || w.workspace)), '/') > 0),
credits AS (
  SELECT workspace, rule, requestid, requestdatetime, request_ts, remoteip, bytessent, log_date FROM key_credits
  UNION ALL
  SELECT workspace, rule, requestid, requestdatetime, request_ts, remoteip, NULL AS bytessent, log_date
  FROM uri_credits)"""

# Credits placed in every closed period holding them, within its day folders.
PLACED_CTE = """placed AS (
  SELECT c.*, p.interval_start, p.interval_end FROM credits c JOIN periods p
    ON c.request_ts BETWEEN p.interval_start AND p.interval_end
   AND c.log_date BETWEEN CAST(p.interval_start AS DATE) AND CAST(p.interval_end AS DATE))"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BILLING_CTES = with_ctes(ACCESS_POINTS_CTE, STORES_CTE, WORKSPACES_CTE, PERIODS_CTE, LOGS_CTE, CREDITS_CTE, PLACED_CTE)


def uuid5_dns_sql(name_sql: str) -> str:
    """DuckDB text of the version-5 DNS-namespace UUID of ``name_sql``."""
    h = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({name_sql}))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h}, 18, 3) || '-' || "
            f"substr({h}, 21, 12))")


# The record pattern of a raw log line, as DuckDB (RE2) reads it.
LINE_PATTERN_SQL = "(?s)" + LINE_PATTERN
_FIELD_NAMES = ", ".join(f"'{n}'" for n in ACCESS_LOG_COLUMNS)


def _field(name: str) -> str:
    raw = f"struct_extract(f, '{name}')"
    if name in LONG_COLUMNS:
        return f"CASE WHEN regexp_full_match({raw}, '[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END AS {name}"
    if name == "accesspointarn":
        return f"nullif({raw}, '') AS {name}"
    return f"{raw} AS {name}"


# Raw lines that match the record pattern, split into the typed log columns.
PARSED_LINES_CTE = f"""parsed AS (
  SELECT file_name, line_no, delivered_at, log_day, {", ".join(_field(n) for n in ACCESS_LOG_COLUMNS)},
         CAST(strptime(log_day, '%Y/%m/%d') AS DATE) AS log_date,
         timezone('UTC', try_strptime(struct_extract(f, 'requestdatetime'), '%d/%b/%Y:%H:%M:%S %z')) AS request_ts
  FROM (SELECT *, regexp_extract(line, '{LINE_PATTERN_SQL}', [{_FIELD_NAMES}]) AS f FROM log_lines
        WHERE regexp_matches(line, '{LINE_PATTERN_SQL}')))"""

# Strict workspace names: only a trailing -s3 is removed.
STRICT_STORES_CTE = f"""stores AS (
  SELECT name, bucket, CASE WHEN suffix(substr(name, {_N + 1}), '-s3')
                            THEN substr(name, {_N + 1}, length(name) - {_N} - 3) ELSE substr(name, {_N + 1}) END AS workspace
  FROM access_points
  WHERE bucket = '{_S.bucket}' AND lower(substr(name, 1, {_N})) = '{_S.name_prefix}')"""


def _v6_groups(s: str) -> str:
    left, right = f"split_part({s}, '::', 1)", f"split_part({s}, '::', 2)"
    n_left = f"(CASE WHEN {left} = '' THEN 0 ELSE len(string_split({left}, ':')) END)"
    n_right = f"(CASE WHEN {right} = '' THEN 0 ELSE len(string_split({right}, ':')) END)"
    expanded = (f"rtrim((CASE WHEN {left} = '' THEN '' ELSE {left} || ':' END) || "
                f"repeat('0:', greatest(0, 8 - {n_left} - {n_right})) || {right}, ':')")
    return (f"(CASE WHEN {s} LIKE '%:::%' OR (length({s}) - length(replace({s}, '::', ''))) / 2 > 1 THEN NULL "
            f"WHEN contains({s}, '::') THEN string_split({expanded}, ':') ELSE string_split({s}, ':') END)")


def address_cte(name: str, source: str) -> str:
    """CTE ``name(text, family, value)`` over ``source(text)``: IPv4 or IPv6 text as a 128-bit value."""
    octet = "string_split(text, '.')"
    v4 = " + ".join(f"(CAST({octet}[{i + 1}] AS UHUGEINT) << {24 - 8 * i})" for i in range(4))
    v6 = " + ".join(f"(CAST('0x' || g[{i + 1}] AS UHUGEINT) << {112 - 16 * i})" for i in range(8))
    return f"""{name} AS (
  SELECT text,
         CASE WHEN is4 THEN 'ipv4' WHEN is6 THEN 'ipv6' END AS family,
         CASE WHEN is4 THEN {v4} WHEN is6 THEN {v6} END AS value
  FROM (SELECT text, g, regexp_full_match(text, '{_IPV4}') AS is4,
               NOT regexp_full_match(text, '{_IPV4}') AND g IS NOT NULL AND len(g) = 8
               AND regexp_full_match(array_to_string(g, ':'), '([0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}') AS is6
        FROM (SELECT text, CASE WHEN contains(text, ':') THEN {_v6_groups("lower(text)")} END AS g FROM {source})))"""


# Published prefixes as (family, value, bits, region).
PREFIXES_CTE = address_cte(
    "prefix_addrs", "(SELECT DISTINCT split_part(ip_prefix, '/', 1) AS text FROM ip_ranges)") + """,
prefixes AS (
  SELECT a.family, a.value, CAST(split_part(r.ip_prefix, '/', 2) AS INTEGER) AS bits, r.region
  FROM ip_ranges r JOIN prefix_addrs a ON a.text = split_part(r.ip_prefix, '/', 1)
  WHERE a.family IS NOT NULL AND contains(r.ip_prefix, '/'))"""


def classes_cte(source: str) -> str:
    """CTE ``classes(remoteip, egress_class)`` for the distinct texts of ``source(text)``.

    An address covered by a home-region prefix is REGION, by any other prefix INTERREGION, else INTERNET;
    text that is no address gets null.  Coverage: equal leading bits, tested by shifting off the host bits.
    """
    width = "(CASE WHEN a.family = 'ipv4' THEN 32 ELSE 128 END)"
    return address_cte("addrs", source) + f""",
classes AS (
  SELECT a.text AS remoteip,
         CASE WHEN a.family IS NULL THEN NULL
              WHEN bool_or(p.region = '{_S.home_region}') THEN 'REGION'
              WHEN count(p.region) > 0 THEN 'INTERREGION' ELSE 'INTERNET' END AS egress_class
  FROM addrs a LEFT JOIN prefixes p ON a.family = p.family
   AND (a.value >> CAST({width} - p.bits AS UHUGEINT)) = (p.value >> CAST({width} - p.bits AS UHUGEINT))
  GROUP BY a.text, a.family)"""


# Usage and events over the placed credits; needs the CTEs of BILLING_CTES and PREFIXES_CTE.
USAGE_CTES = classes_cte(
    "(SELECT DISTINCT remoteip AS text FROM placed WHERE rule = 'key' AND remoteip <> '-')") + """,
billable AS (
  SELECT p.workspace, p.interval_start, p.interval_end, p.remoteip, coalesce(sum(p.bytessent), 0) AS bytes,
         c.egress_class
  FROM placed p JOIN classes c ON c.remoteip = p.remoteip
  WHERE p.rule = 'key' AND p.remoteip <> '-' AND c.egress_class IS NOT NULL GROUP BY ALL),
transfer AS (
  SELECT workspace, interval_start, interval_end, 'AWS-S3-DATA-TRANSFER-OUT-' || egress_class AS sku,
         CAST(sum(bytes) AS BIGINT) AS bytes,
         round_even(CAST(sum(bytes) AS DOUBLE) / 1073741824, 6) AS quantity
  FROM billable GROUP BY ALL),
calls AS (
  SELECT w.workspace, p.interval_start, p.interval_end,
         CAST((SELECT count(*) FROM placed c WHERE c.workspace = w.workspace AND c.interval_start = p.interval_start)
              AS DOUBLE) AS quantity
  FROM workspaces w CROSS JOIN periods p),
usage AS (
  SELECT workspace, interval_start, interval_end, 'AWS-S3-API-CALLS' AS sku, quantity FROM calls
  UNION ALL
  SELECT workspace, interval_start, interval_end, sku, quantity FROM transfer)"""

_START = "strftime(interval_start, '%Y-%m-%dT%H:%M:%S+00:00')"
EVENTS_CTE = f"""events AS (
  SELECT {uuid5_dns_sql(f"workspace || '-' || sku || '-' || {_START}")} AS uuid, {_START} AS event_start,
         strftime(interval_end, '%Y-%m-%dT%H:%M:%S+00:00') AS event_end, sku, CAST(NULL AS VARCHAR) AS user,
         workspace, quantity
  FROM usage)"""

# Billing events over the log table, and over raw lines (folder day from log_day).
TABLE_EVENTS_SQL_PREFIX = BILLING_CTES + ",\n" + PREFIXES_CTE + ",\n" + USAGE_CTES + ",\n" + EVENTS_CTE + "\n"
LINES_EVENTS_SQL_PREFIX = with_ctes(
    ACCESS_POINTS_CTE, STORES_CTE, WORKSPACES_CTE, PERIODS_CTE, PARSED_LINES_CTE, "logs AS (SELECT * FROM parsed)",
    CREDITS_CTE, PLACED_CTE, PREFIXES_CTE, USAGE_CTES, EVENTS_CTE)


def events_sql_prefix(periods_cte: str = PERIODS_CTE, stores_cte: str = STORES_CTE, placed_cte: str = PLACED_CTE,
                      credits_cte: str = CREDITS_CTE, calls_expr: str = "count(*)") -> str:
    """CTEs down to ``events`` over raw lines, with the periods, names, credits and placement given.

    ``calls_expr`` aggregates the placed rows of one workspace and period into its call count.
    """
    usage = USAGE_CTES.replace("CAST((SELECT count(*) FROM placed c", f"CAST((SELECT {calls_expr} FROM placed c")
    return with_ctes(ACCESS_POINTS_CTE, stores_cte, WORKSPACES_CTE, periods_cte, PARSED_LINES_CTE,
                     "logs AS (SELECT * FROM parsed)", credits_cte, placed_cte, PREFIXES_CTE, usage, EVENTS_CTE)


# Credits of raw lines that keep the line's identity and delivery time.
LINE_CREDITS_CTE = CREDITS_CTE.replace(
    "SELECT workspace, rule, requestid, requestdatetime, request_ts, remoteip, bytessent, log_date FROM key_credits",
    "SELECT workspace, rule, file_name, line_no, delivered_at, requestid, requestdatetime, request_ts, remoteip, "
    "bytessent, log_date FROM key_credits").replace(
    "SELECT workspace, rule, requestid, requestdatetime, request_ts, remoteip, NULL AS bytessent, log_date",
    "SELECT workspace, rule, file_name, line_no, delivered_at, requestid, requestdatetime, request_ts, remoteip, "
    "NULL AS bytessent, log_date")

# Strict credits: the list name must be followed directly by / or %2F.
STRICT_LINE_CREDITS_CTE = LINE_CREDITS_CTE.replace(
    """    ON instr(l.request_uri, 'prefix=' || w.workspace) > 0
   AND instr(substr(l.request_uri, instr(l.request_uri, 'prefix=' || w.workspace)
                    + length('prefix=' || w.workspace)), '/') > 0)""",
    """    ON contains(l.request_uri, 'prefix=' || w.workspace || '/')
    OR contains(l.request_uri, 'prefix=' || w.workspace || '%2F')
    OR contains(l.request_uri, 'prefix=' || w.workspace || '%2f'))""")

# Placement in half-open periods, and placement with the 3-hour delivery allowance.
HALF_OPEN_PLACED_CTE = PLACED_CTE.replace(
    "ON c.request_ts BETWEEN p.interval_start AND p.interval_end",
    "ON c.request_ts >= p.interval_start AND c.request_ts < p.interval_end")
HOLDBACK_PLACED_CTE = PLACED_CTE.replace(
    "AND c.log_date BETWEEN", "AND timezone('UTC', c.delivered_at) <= p.interval_end + INTERVAL 3 HOUR AND c.log_date BETWEEN")

HOURLY_PERIODS_CTE = """periods AS (
  SELECT TIMESTAMP '2025-02-01' + k * INTERVAL 1 HOUR AS interval_start,
         TIMESTAMP '2025-02-01' + (k + 1) * INTERVAL 1 HOUR AS interval_end
  FROM range(672) t(k))"""

# Placement in half-open periods by request time alone, with no folder rule.
TIME_ONLY_PLACED_CTE = """placed AS (
  SELECT c.*, p.interval_start, p.interval_end FROM credits c JOIN periods p
    ON c.request_ts >= p.interval_start AND c.request_ts < p.interval_end)"""

# Day windows from 2025-01-01 covering every request time of the tables.
DAY_WINDOWS_CTE = """periods AS (
  SELECT TIMESTAMP '2025-01-01' + k * INTERVAL 1 DAY AS interval_start,
         TIMESTAMP '2025-01-01' + (k + 1) * INTERVAL 1 DAY AS interval_end
  FROM range(120) t(k))"""
