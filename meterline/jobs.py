"""Metering jobs over a folder of tables, one function per job.

Each job takes a Spark session and the folder holding the tables as
``{name}.parquet`` and returns its result as a DataFrame.  Another deployment's
:class:`~meterline.settings.MeteringSettings` can be given; outputs that must be
written go to fresh folders under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.ids import event_id
from meterline.functions import timefmt, units
from meterline.functions.timefmt import iso_utc
from meterline.operators import attribution, egress, periods as periods_op, usage, workspaces as ws_op
from meterline.operators import checks_sql as _sql
from meterline.operators import storage as storage_op
from meterline.operators.storage import bucket_objects, latest_snapshot_time, snapshot_times
from meterline.operators.storage import read_object_inventory as dedupe_inventory
from meterline.plans import audits, billing, cycle, evidence, ledger, reports, revisions, statement, storage
from meterline.plans.billing import BillingRules
from meterline.session import fresh_dir, use_utc
from meterline.settings import (
    SKU_API_CALLS, SKU_TRANSFER_INTERNET, SKU_TRANSFER_INTERREGION, SKU_TRANSFER_REGION, MeteringSettings,
)
from meterline.sources import access_logs as logs_src
from meterline.sources import outbox, sinks
from meterline.sources.tables import read_table

SETTINGS = MeteringSettings()
# When this run writes to the ledger.
RUN_WRITTEN_AT = datetime(2025, 3, 1, 4, tzinfo=timezone.utc)
# Periods recomputed by the restatement job after late logs arrived.
RESTATED_STARTS = [datetime(2025, 2, d, tzinfo=timezone.utc) for d in (10, 11, 12)]
# Time range of the range-scan jobs.
RANGE_START = datetime(2025, 2, 10, tzinfo=timezone.utc)
RANGE_END = datetime(2025, 2, 11, tzinfo=timezone.utc)
# Ingest cursor of the incremental ingest job.
INGEST_CURSOR = datetime(2025, 2, 20, tzinfo=timezone.utc)
# First run and number of daily cycles of the catch-up job.
CATCH_UP_FIRST_AS_OF = datetime(2025, 2, 22, 4, tzinfo=timezone.utc)
CATCH_UP_CYCLES = 8


class Tables:
    def __init__(self, spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS):
        use_utc(spark)
        self.spark, self.folder, self.settings = spark, folder, settings

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def access_points(self) -> DataFrame:
        return ws_op.read_access_points(self.access_point_pages)

    def workspaces(self, strict: bool = False) -> DataFrame:
        s = self.settings
        return ws_op.workspace_set(self.access_points(), s.bucket, s.name_prefix, strict)

    def periods(self, period: timedelta | None = None) -> periods_op.Periods:
        s = self.settings
        return periods_op.billing_periods(s.since, s.as_of, period or s.period, s.delay)

    def logs(self) -> DataFrame:
        return logs_src.with_request_ts(self.access_logs)


def _metered_logs(t: Tables, strict: bool = False, folder_rule: bool = True) -> DataFrame:
    w = t.workspaces(strict)
    placed = periods_op.assign_periods(t.logs(), t.periods(), log_date="log_date" if folder_rule else None,
                                       closed=not strict)
    return attribution.credit_requests(placed, w, ws_op.name_lengths(w), strict)


def _totals(t: Tables) -> DataFrame:
    return usage.usage_totals(_metered_logs(t))


def _classifier(t: Tables) -> egress.EgressClassifier:
    return egress.classifier_for(t.ip_ranges, t.settings.home_region)


# Sources and parsing

def parse_access_logs(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Raw log lines to the typed log columns, folder date and request time.

    The parsed lines are stored, with those that are no records set aside.
    """
    records, _ = logs_src.store_log_lines(Tables(spark, folder, settings).log_lines, fresh_dir(spark, "parsed-lines"))
    return records


def rejected_log_lines(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Lines that are not access-log records, written to their own output and read back."""
    path = fresh_dir(spark, "rejected-lines")
    logs_src.rejected_log_lines(Tables(spark, folder, settings).log_lines).write.parquet(path)
    return spark.read.parquet(path)


def scan_log_days(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Rows of the log table filed on the day folders of one range, whatever their time."""
    rows = logs_src.scan_log_days(Tables(spark, folder, settings).access_logs, RANGE_START, RANGE_END)
    return rows.select("requestid", "requestdatetime", "key", "request_uri", "remoteip", "bytessent", "log_date")


def requests_in_range(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Rows whose request time lies in a closed range, whatever folder holds them."""
    rows = logs_src.requests_in_range(Tables(spark, folder, settings).access_logs, RANGE_START, RANGE_END)
    return rows.select("requestid", "request_ts", "key", "request_uri", "remoteip", "bytessent", "log_date")


def register_log_table(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Store parsed lines as the ``access_log_records`` table by log date; rows per date."""
    path = fresh_dir(spark, "access-log-records")
    lines = Tables(spark, folder, settings).log_lines
    table = logs_src.register_log_table(spark, lines, "access_log_records", path)
    return table.groupBy("log_date").agg(F.count("*").alias("n_rows"))


def ingest_new_log_files(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Records of files delivered after the ingest cursor, appended to the day-partitioned table."""
    path = fresh_dir(spark, "ingested-logs")
    logs_src.ingest_new_log_files(Tables(spark, folder, settings).log_lines, path, INGEST_CURSOR)
    return logs_src.read_ingested(spark, path).select(*logs_src.PARSED_COLUMNS)


def read_access_points(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Every access point over all pages of the listing."""
    return Tables(spark, folder, settings).access_points()


def read_object_inventory(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Inventory rows, one per object per snapshot."""
    return dedupe_inventory(Tables(spark, folder, settings).object_inventory)


# Workspaces and periods

def filter_workspace_stores(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Access points that are workspace stores: on the bucket, with the name prefix in any case."""
    t = Tables(spark, folder, settings)
    return ws_op.filter_workspace_stores(t.access_points(), t.settings.bucket, t.settings.name_prefix)


def workspace_names(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Each workspace store's workspace name: prefix dropped, every ``-s3`` removed."""
    t = Tables(spark, folder, settings)
    return ws_op.workspace_names(t.access_points(), t.settings.bucket, t.settings.name_prefix)


def workspace_names_strict(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Workspace names under the strict rule: only a trailing ``-s3`` is removed."""
    t = Tables(spark, folder, settings)
    return ws_op.workspace_names(t.access_points(), t.settings.bucket, t.settings.name_prefix, strict=True)


def storage_targets(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """One storage sampling target per workspace-store access point."""
    t = Tables(spark, folder, settings)
    return ws_op.storage_targets(t.access_points(), t.settings.bucket, t.settings.name_prefix)


def colliding_workspace_names(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Workspaces named by two or more access points, which would bill twice if not deduplicated."""
    t = Tables(spark, folder, settings)
    return ws_op.colliding_workspace_names(t.access_points(), t.settings.bucket, t.settings.name_prefix)


def billing_grid(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Every workspace paired with every closed daily period."""
    t = Tables(spark, folder, settings)
    return periods_op.billing_grid(t.workspaces(), t.periods(), t.settings.bucket)


def align_to_period(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Request times snapped to the day, hour and week grids."""
    rows = Tables(spark, folder, settings).logs().where(F.col("request_ts").isNotNull())
    ts = F.col("request_ts")
    return rows.select("requestid", "request_ts", timefmt.align_to_period(ts, 86400).alias("day_start"),
                       timefmt.align_to_period(ts, 3600).alias("hour_start"),
                       timefmt.align_to_period(ts, 7 * 86400).alias("week_start"))


def bytes_to_gib(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Bytes sent by each request in GiB, rounded to six decimals with ties to even."""
    rows = Tables(spark, folder, settings).access_logs.where(F.col("bytessent").isNotNull())
    return rows.select("requestid", "bytessent", units.bytes_to_gib(F.col("bytessent")).alias("gib"))


def event_ids(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Ids of every (workspace, period, sku) that a billing run can emit."""
    grid = billing_grid(spark, folder, settings)
    skus = F.explode(F.array(*[F.lit(s) for s in (SKU_API_CALLS, SKU_TRANSFER_REGION, SKU_TRANSFER_INTERREGION,
                                                  SKU_TRANSFER_INTERNET)]))
    rows = grid.select("workspace", "interval_start", skus.alias("sku"))
    return rows.withColumn("uuid", event_id(F.col("workspace"), F.col("sku"), iso_utc(F.col("interval_start"))))


def iso_timestamps(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """ISO-8601 text of every distinct object modification time."""
    rows = Tables(spark, folder, settings).object_inventory.select("last_modified").where(
        F.col("last_modified").isNotNull()).distinct()
    return rows.withColumn("iso", iso_utc(F.col("last_modified")))


# Attribution and usage over the log table

def attribute_by_key(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Requests credited to the workspace whose name plus ``/`` begins the key."""
    t = Tables(spark, folder, settings)
    rows = attribution.attribute_by_key(t.access_logs, t.workspaces())
    return rows.select("workspace", "requestid", "requestdatetime", "key", "remoteip", "bytessent", "log_date")


def attribute_list_calls(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """List requests credited to every workspace named after ``prefix=`` with a later ``/``."""
    t = Tables(spark, folder, settings)
    w = t.workspaces()
    rows = attribution.attribute_list_calls(t.access_logs, w, ws_op.name_lengths(w))
    return rows.select("workspace", "requestid", "requestdatetime", "request_uri", "log_date")


def attributed_requests(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """All credits by either rule as a bag; a row matched by both rules appears twice."""
    t = Tables(spark, folder, settings)
    w = t.workspaces()
    credited = attribution.credit_requests(t.access_logs, w, ws_op.name_lengths(w))
    return attribution.attributed_requests(credited).select(
        "workspace", "rule", "requestid", "requestdatetime", "remoteip", "bytessent", "log_date")


def assign_periods(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Credits placed in every closed period holding them, within its day folders."""
    bag = attribution.attributed_requests(_metered_logs(Tables(spark, folder, settings)))
    return bag.select("workspace", "rule", "requestid", "request_ts", "remoteip", "bytessent", "log_date",
                      "interval_start", "interval_end")


def api_call_counts(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Calls per workspace and day by both rules, for pairs with calls."""
    return usage.count_calls(_metered_logs(Tables(spark, folder, settings)))


def api_call_counts_strict(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Calls per workspace and day under the strict rules, for pairs with calls."""
    return usage.count_calls(_metered_logs(Tables(spark, folder, settings), strict=True), strict=True)


def zero_fill_usage(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Calls for every workspace and day, zero where there were none."""
    t = Tables(spark, folder, settings)
    calls = usage.count_calls(_metered_logs(t))
    return usage.zero_fill_usage(calls, t.workspaces(), t.periods(), t.settings.bucket)


def weekly_api_call_counts(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Calls per workspace per 7-day period of the 2020-01-01 grid, zero included."""
    t = Tables(spark, folder, settings)
    w = t.workspaces()
    weeks = t.periods(timedelta(days=7))
    placed = periods_op.assign_periods(t.logs(), weeks)
    metered = attribution.credit_requests(placed, w, ws_op.name_lengths(w))
    return usage.zero_fill_usage(usage.count_calls(metered), w, weeks, t.settings.bucket)


def transfer_by_ip(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Bytes per workspace, day and remote address for key-credited requests."""
    return usage.transfer_by_ip(_totals(Tables(spark, folder, settings)))


def billable_transfers(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Per-address transfer that can be billed, with its egress class."""
    t = Tables(spark, folder, settings)
    rows = usage.billable_transfers(usage.transfer_by_ip(_totals(t)), _classifier(t))
    return rows.select("workspace", "interval_start", "remoteip", "bytes", "egress_class")


def transfer_by_sku(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Transfer per workspace, day and egress class as its SKU, in GiB."""
    t = Tables(spark, folder, settings)
    rows = usage.transfer_by_sku(usage.billable_transfers(usage.transfer_by_ip(_totals(t)), _classifier(t)))
    return rows.select("workspace", "interval_start", "sku", "bytes", "quantity")


def usage_by_sku(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Call counts and transfer totals stacked as one row per workspace, day and SKU."""
    t = Tables(spark, folder, settings)
    u = billing.usage_from_logs(t.logs(), t.workspaces(), t.ip_ranges, t.periods(), t.settings)
    return u.usage


def format_billing_events(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Billing events over the registered log table (folder day = ``log_date``)."""
    t = Tables(spark, folder, settings)
    return billing.billing_events_from_logs(t.logs(), t.workspaces(), t.ip_ranges, t.periods(), t.settings)


def classify_egress(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Egress class of every remote address in the log table."""
    t = Tables(spark, folder, settings)
    ips = t.access_logs.where(F.col("remoteip").isNotNull() & (F.col("remoteip") != "-")).select("remoteip").distinct()
    return _classifier(t).classify(ips, "remoteip")


def flatten_ip_ranges(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """The published ranges as disjoint address runs labelled same-region or other-region."""
    t = Tables(spark, folder, settings)
    return egress.flatten_ip_ranges_text(t.ip_ranges, t.settings.home_region)


def unclassifiable_addresses(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Remote address values that are not addresses, with their row counts."""
    return egress.unclassifiable_addresses(Tables(spark, folder, settings).access_logs)


def cdn_excluded_transfer(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Key-credited requests to the CDN address ``-`` and their bytes, left out of billing."""
    return audits.cdn_excluded_transfer(_metered_logs(Tables(spark, folder, settings)))


def approx_distinct_clients(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Estimated distinct client addresses per workspace and day."""
    return reports.approx_distinct_clients(_metered_logs(Tables(spark, folder, settings)))


def shared_prefix_overcount(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """List calls credited only because a workspace name prefixes another listed name."""
    t = Tables(spark, folder, settings)
    return audits.shared_prefix_overcount(t.logs(), t.workspaces(), t.periods())


def unattributed_requests(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Per folder day, requests no workspace is credited with, and their bytes."""
    t = Tables(spark, folder, settings)
    return audits.unattributed_requests(t.access_logs, t.workspaces())


def strict_unattributed_requests(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Per folder day, requests that the strict rules credit to no workspace, and their bytes."""
    t = Tables(spark, folder, settings)
    return audits.unattributed_requests(t.access_logs, t.workspaces(strict=True), strict=True)


def usage_revisions(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Daily totals built up folder by folder: what each night added, and which metered days it revised."""
    t = Tables(spark, folder, settings)
    path = fresh_dir(spark, "usage-revisions")
    revisions.add_new_folders(t.log_lines, t.workspaces(), t.ip_ranges, t.settings.home_region, path)
    return revisions.read_revisions(spark, path)


# Billing from raw lines

def _events(t: Tables, rules: BillingRules = BillingRules(), period: timedelta | None = None) -> DataFrame:
    return billing.access_billing_events(t.log_lines, t.workspaces(rules.strict), t.ip_ranges, t.periods(period),
                                         t.settings, rules)


def _stored_records(t: Tables, more: tuple[str, ...] = ()) -> DataFrame:
    """The billed days' log records, parsed once and stored beside the lines that are none."""
    lines = billing.lines_for(t.log_lines, t.periods())
    return logs_src.store_log_lines(lines, fresh_dir(t.spark, "parsed-lines"), [*more, *billing.METERED_LOG_COLUMNS])[0]


def billing_evidence(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """The log records behind each billing event of :func:`access_billing_events`."""
    t = Tables(spark, folder, settings)
    return evidence.billing_evidence(_stored_records(t, tuple(logs_src.LINE_KEY)), t.workspaces(), _classifier(t), t.periods())


def _events_from(records: DataFrame, t: Tables, rules: BillingRules = BillingRules()) -> DataFrame:
    return billing.billing_events_from_logs(records, t.workspaces(rules.strict), t.ip_ranges, t.periods(), t.settings,
                                            rules)


def access_billing_events(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Flagship: raw lines to billing events for every workspace and closed day.

    Lines are parsed once, and rejected ones set aside; events go to the billing
    sink, which is read back as the result.
    """
    t = Tables(spark, folder, settings)
    events = _events_from(_stored_records(t), t)
    sink = sinks.write_billing_events(events, fresh_dir(spark, "billing-events"), t.periods().start_days())
    return sink.drop("event_date")


def access_billing_events_strict(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Billing events under the strict rules."""
    return _events(Tables(spark, folder, settings), BillingRules(strict=True))


def hourly_access_billing_events(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Billing events for hourly periods (their own sink: ids equal daily ones)."""
    return _events(Tables(spark, folder, settings), period=timedelta(hours=1))


def late_log_holdback(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Billing events when each period closes 3 hours after its end: later lines are missed."""
    t = Tables(spark, folder, settings)
    return _events(t, BillingRules(holdback=t.settings.delay))


def write_billing_events(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Billing events published to a fresh sink, one copy per uuid."""
    t = Tables(spark, folder, settings)
    return sinks.write_billing_events(_events(t), fresh_dir(spark, "billing-events"), t.periods().start_days())


def publish_usage_messages(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Events the ledger does not hold and the latest storage samples, as messages in an outbox."""
    t = Tables(spark, folder, settings)
    unsent = _events_from(_stored_records(t), t).join(t.billing_ledger.select("uuid"), "uuid", "left_anti")
    newest = latest_snapshot_time(t.object_inventory)
    samples = storage.storage_samples(t.object_inventory, t.workspaces(), t.settings.bucket, snapshot=newest)
    path = fresh_dir(spark, "outbox")
    outbox.publish(outbox.event_messages(unsent), path, outbox.EVENT_TOPIC, t.periods().start_days())
    outbox.publish(outbox.sample_messages(samples), path, outbox.SAMPLE_TOPIC, [newest.date()] if newest else [])
    return outbox.read_outbox(spark, path)


def billing_mode_differences(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Events whose quantity differs between the default and the strict rules."""
    t = Tables(spark, folder, settings)
    records = _stored_records(t)
    strict = _events_from(records, t, BillingRules(strict=True))
    return audits.billing_mode_differences(_events_from(records, t), strict)


def missed_late_requests(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Calls in a period's time range but filed in a folder the period never reads."""
    t = Tables(spark, folder, settings)
    w = t.workspaces()
    logs = logs_src.parse_access_logs(t.log_lines)
    placed = periods_op.assign_periods(logs, t.periods(), log_date=None)
    credited = attribution.credit_requests(placed, w, ws_op.name_lengths(w))
    return audits.missed_late_requests(credited)


def late_delivery_share(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Per day, the share of log lines delivered after the 3-hour allowance, to judge the holdback."""
    t = Tables(spark, folder, settings)
    logs = logs_src.parse_access_logs(t.log_lines, keep=("delivered_at",))
    return audits.late_delivery_share(logs, t.periods(), t.settings.delay)


def hourly_late_delivery_share(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Per hour, the share of log lines delivered after the 3-hour allowance, to size hourly billing's holdback."""
    t = Tables(spark, folder, settings)
    logs = logs_src.parse_access_logs(t.log_lines, keep=("delivered_at",))
    return audits.late_delivery_share(logs, t.periods(timedelta(hours=1)), t.settings.delay)


def repeated_log_records(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Log lines delivered more than once, which metering counts again."""
    return audits.repeated_log_records(Tables(spark, folder, settings).log_lines)


def monthly_usage_rollup(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Billing events summed per workspace, calendar month and SKU."""
    return reports.monthly_usage_rollup(_events(Tables(spark, folder, settings)))


def top_internet_egress_workspaces(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """The ten workspaces with the most internet egress over the billed periods."""
    return reports.top_internet_egress_workspaces(_events(Tables(spark, folder, settings)))


def workspace_usage_report(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Per workspace: calls, egress GiB by class and current storage."""
    t = Tables(spark, folder, settings)
    w = t.workspaces()
    samples = storage.storage_samples(t.object_inventory, w, t.settings.bucket)
    return reports.workspace_usage_report(_events(t), samples, w)


# Storage

def _written_samples(t: Tables, snapshots: list[datetime | None]) -> DataFrame:
    """Samples at the given snapshots in a fresh sink; the known days spare a pass to find them."""
    snapshots = [when for when in snapshots if when is not None]
    series = storage.storage_sample_series(t.object_inventory, t.workspaces(), t.settings.bucket, snapshots)
    days = sorted({when.date() for when in snapshots})
    return sinks.write_storage_samples(series, fresh_dir(t.spark, "storage-samples"), days)


def attribute_objects(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Objects of the latest snapshot credited to every workspace whose name begins the key."""
    t = Tables(spark, folder, settings)
    w = t.workspaces()
    objects = bucket_objects(t.object_inventory, t.settings.bucket, [latest_snapshot_time(t.object_inventory)])
    return attribution.attribute_objects(objects, w, ws_op.name_lengths(w)).select("workspace", "key", "size")


def storage_by_workspace(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Bytes and GiB per workspace holding objects in the latest snapshot."""
    t = Tables(spark, folder, settings)
    totals = storage.stored_bytes(t.object_inventory, t.workspaces(), t.settings.bucket,
                                  [latest_snapshot_time(t.object_inventory)], zero_fill=False)
    return totals.select("workspace", "bytes", units.bytes_to_gib(F.col("bytes")).alias("gib"))


def storage_samples(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Samples at the latest snapshot, written to the storage-sample sink and read back."""
    t = Tables(spark, folder, settings)
    return _written_samples(t, [latest_snapshot_time(t.object_inventory)]).drop("sample_date")


def storage_samples_strict(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Storage samples where an object counts only under its own workspace folder."""
    t = Tables(spark, folder, settings)
    return storage.storage_samples(t.object_inventory, t.workspaces(strict=True), t.settings.bucket, strict=True)


def format_storage_samples(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Storage samples for the workspaces holding objects in the latest snapshot."""
    t = Tables(spark, folder, settings)
    return storage.held_storage_samples(t.object_inventory, t.workspaces(), t.settings.bucket)


def storage_sample_series(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """One sample per workspace per snapshot, appended to a sample sink; rerunning adds nothing."""
    t = Tables(spark, folder, settings)
    return _written_samples(t, snapshot_times(t.object_inventory)).drop("sample_date")


def monthly_statement(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """What each workspace used in the billed month: written events by SKU, and storage in GiB-hours."""
    t = Tables(spark, folder, settings)
    samples = storage.storage_sample_series(t.object_inventory, t.workspaces(), t.settings.bucket)
    return statement.monthly_statement(t.billing_ledger, samples, t.settings.since)


def inventory_changes(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Objects that each inventory snapshot added, changed or removed against the one before."""
    return storage_op.inventory_changes(Tables(spark, folder, settings).object_inventory)


def storage_growth(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Stored bytes per workspace and snapshot, with the change since the previous one."""
    t = Tables(spark, folder, settings)
    return storage.storage_growth(t.object_inventory, t.workspaces(), t.settings.bucket)


def write_storage_samples(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Storage samples published to a fresh sink, one copy per uuid."""
    t = Tables(spark, folder, settings)
    return _written_samples(t, [latest_snapshot_time(t.object_inventory)])


# Ledger

def pending_periods(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Workspace-day pairs the ledger holds no call event for: the work still to bill."""
    t = Tables(spark, folder, settings)
    grid = periods_op.billing_grid(t.workspaces(), t.periods(), t.settings.bucket)
    return ledger.pending_periods(grid, t.billing_ledger)


def idempotent_replay(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Events of a rerun that the ledger does not hold yet, appended to its additions."""
    t = Tables(spark, folder, settings)
    additions = fresh_dir(spark, "ledger-additions")
    added = ledger.append_new_events(_events(t), t.billing_ledger, additions, RUN_WRITTEN_AT)
    return added.drop("written_at")


def merge_billing_events(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """The ledger upserted with a recomputation by uuid and stored; existing rows win."""
    t = Tables(spark, folder, settings)
    merged = ledger.merge_billing_events(t.billing_ledger, _events(t), RUN_WRITTEN_AT)
    return ledger.store_ledger(merged, fresh_dir(spark, "ledger"))


def restate_periods(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Replace the ledger rows of three periods with events recomputed from all lines, and store it."""
    t = Tables(spark, folder, settings)
    span = periods_op.Periods(RESTATED_STARTS[0], t.settings.period, len(RESTATED_STARTS))
    events = billing.access_billing_events(t.log_lines, t.workspaces(), t.ip_ranges, span, t.settings)
    restated = ledger.restate_periods(t.billing_ledger, events, RESTATED_STARTS, RUN_WRITTEN_AT)
    return ledger.store_ledger(restated, fresh_dir(spark, "ledger"))


def ledger_drift(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Ledger ids whose first written quantity differs from a recomputation, or has none."""
    t = Tables(spark, folder, settings)
    return ledger.ledger_drift(t.billing_ledger, _events(t))


def replay_conflicts(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Ledger ids written more than once with different quantities."""
    return ledger.replay_conflicts(Tables(spark, folder, settings).billing_ledger)


def catch_up_backfill(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """Daily cycles from 2025-02-22 billing every closed pending period once."""
    t = Tables(spark, folder, settings)
    return cycle.catch_up_backfill(t.log_lines, t.access_point_pages, t.ip_ranges, t.billing_ledger, t.settings,
                                   CATCH_UP_FIRST_AS_OF, CATCH_UP_CYCLES)


def metering_cycle(spark: SparkSession, folder: str, settings: MeteringSettings = SETTINGS) -> DataFrame:
    """One run: billing for the backfill periods and storage samples, to two sinks."""
    t = Tables(spark, folder, settings)
    return cycle.metering_cycle(t.log_lines, t.access_point_pages, t.ip_ranges, t.object_inventory, t.settings,
                                fresh_dir(spark, "billing-events"), fresh_dir(spark, "storage-samples"))



# SQL statements of the jobs above, for checking them with DuckDB over the same
# tables.  They use plain predicates (starts_with, instr, BETWEEN) rather than
# the rewrites the jobs use.

_W = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE)
_W_STRICT = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STRICT_STORES_CTE, _sql.WORKSPACES_CTE)
_LOG_COLS = ", ".join(logs_src.ACCESS_LOG_COLUMNS)

PARSE_ACCESS_LOGS_SQL = (
    _sql.with_ctes(_sql.PARSED_LINES_CTE)
    + f"SELECT file_name, line_no, {_LOG_COLS}, log_date, request_ts FROM parsed")

REJECTED_LOG_LINES_SQL = (
    f"SELECT file_name, line_no, log_day, line FROM log_lines "
    f"WHERE NOT coalesce(regexp_matches(line, '{_sql.LINE_PATTERN_SQL}'), false)")

REQUESTS_IN_RANGE_SQL = _sql.with_ctes(_sql.LOGS_CTE) + (
    "SELECT requestid, request_ts, key, request_uri, remoteip, bytessent, log_date FROM logs "
    "WHERE request_ts BETWEEN TIMESTAMP '2025-02-10' AND TIMESTAMP '2025-02-11'")

SCAN_LOG_DAYS_SQL = (
    "SELECT requestid, requestdatetime, key, request_uri, remoteip, bytessent, log_date FROM access_logs "
    "WHERE log_date BETWEEN DATE '2025-02-10' AND DATE '2025-02-11'")

READ_ACCESS_POINTS_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE) + (
    "SELECT page_id, bucket, name, network_origin, access_point_arn, alias FROM access_points")

FILTER_WORKSPACE_STORES_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE) + (
    "SELECT a.bucket, a.name, a.network_origin, a.access_point_arn FROM access_points a "
    "JOIN stores s ON a.name = s.name")

WORKSPACE_NAMES_STRICT_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STRICT_STORES_CTE) + (
    "SELECT name, bucket, workspace FROM stores")

STORAGE_TARGETS_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE) + (
    "SELECT workspace, bucket AS bucket_name, name AS access_point_name FROM stores")

COLLIDING_WORKSPACE_NAMES_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE) + (
    "SELECT workspace, CAST(count(*) AS BIGINT) AS n_access_points, list_sort(list(name)) AS access_point_names "
    "FROM stores GROUP BY workspace HAVING count(*) >= 2")

BYTES_TO_GIB_SQL = (
    "SELECT requestid, bytessent, round_even(CAST(bytessent AS DOUBLE) / 1073741824, 6) AS gib "
    "FROM access_logs WHERE bytessent IS NOT NULL")

ALIGN_TO_PERIOD_SQL = _sql.with_ctes(_sql.LOGS_CTE) + (
    "SELECT requestid, request_ts, time_bucket(INTERVAL 1 DAY, request_ts, TIMESTAMP '2020-01-01') AS day_start, "
    "time_bucket(INTERVAL 1 HOUR, request_ts, TIMESTAMP '2020-01-01') AS hour_start, "
    "time_bucket(INTERVAL 7 DAY, request_ts, TIMESTAMP '2020-01-01') AS week_start "
    "FROM logs WHERE request_ts IS NOT NULL")

ISO_TIMESTAMPS_SQL = (
    "SELECT u AS last_modified, strftime(u, '%Y-%m-%dT%H:%M:%S') || "
    "CASE WHEN microsecond(u) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(u) % 1000000 AS VARCHAR), 6, '0') "
    "ELSE '' END || '+00:00' AS iso "
    "FROM (SELECT DISTINCT last_modified AS t, timezone('UTC', last_modified) AS u FROM object_inventory "
    "WHERE last_modified IS NOT NULL)")

_ISO_START = "strftime(p.interval_start, '%Y-%m-%dT%H:%M:%S+00:00')"
_EVENT_UUID = _sql.uuid5_dns_sql(f"w.workspace || '-' || k.sku || '-' || {_ISO_START}")
EVENT_IDS_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.PERIODS_CTE) + (
    f"SELECT w.workspace, p.interval_start, k.sku, "
    f"{_EVENT_UUID} AS uuid "
    "FROM workspaces w CROSS JOIN periods p CROSS JOIN (VALUES ('AWS-S3-API-CALLS'), "
    "('AWS-S3-DATA-TRANSFER-OUT-REGION'), ('AWS-S3-DATA-TRANSFER-OUT-INTERREGION'), "
    "('AWS-S3-DATA-TRANSFER-OUT-INTERNET')) k(sku)")

ATTRIBUTED_REQUESTS_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.LOGS_CTE, _sql.CREDITS_CTE) + (
    "SELECT workspace, rule, requestid, requestdatetime, remoteip, bytessent, log_date FROM credits")

API_CALL_COUNTS_STRICT_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STRICT_STORES_CTE, _sql.WORKSPACES_CTE, _sql.PERIODS_CTE,
    "logs AS (SELECT *, row_number() OVER () AS rid, "
    "timezone('UTC', try_strptime(requestdatetime, '%d/%b/%Y:%H:%M:%S %z')) AS request_ts FROM access_logs)",
    "credited AS (SELECT DISTINCT l.rid, w.workspace, l.request_ts, l.log_date FROM logs l JOIN workspaces w "
    "ON starts_with(l.key, w.workspace || '/') OR contains(l.request_uri, 'prefix=' || w.workspace || '/') "
    "OR contains(l.request_uri, 'prefix=' || w.workspace || '%2F') "
    "OR contains(l.request_uri, 'prefix=' || w.workspace || '%2f'))") + (
    "SELECT c.workspace, p.interval_start, p.interval_end, CAST(count(*) AS BIGINT) AS total_api_calls "
    "FROM credited c JOIN periods p ON c.request_ts >= p.interval_start AND c.request_ts < p.interval_end "
    "AND c.log_date BETWEEN CAST(p.interval_start AS DATE) AND CAST(p.interval_end AS DATE) GROUP BY ALL")

WEEKLY_API_CALL_COUNTS_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE,
    "periods AS (SELECT TIMESTAMP '2025-01-29' + k * INTERVAL 7 DAY AS interval_start, "
    "TIMESTAMP '2025-01-29' + (k + 1) * INTERVAL 7 DAY AS interval_end FROM range(4) t(k))",
    _sql.LOGS_CTE, _sql.CREDITS_CTE, _sql.PLACED_CTE,
    "counts AS (SELECT workspace, interval_start, count(*) AS n FROM placed GROUP BY ALL)") + (
    "SELECT w.workspace, p.interval_start, p.interval_end, CAST(coalesce(c.n, 0) AS BIGINT) AS total_api_calls "
    "FROM workspaces w CROSS JOIN periods p LEFT JOIN counts c "
    "ON c.workspace = w.workspace AND c.interval_start = p.interval_start")

PENDING_PERIODS_SQL = _sql.with_ctes(_sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.PERIODS_CTE) + (
    "SELECT w.workspace, p.interval_start, p.interval_end FROM workspaces w CROSS JOIN periods p "
    "WHERE NOT EXISTS (SELECT 1 FROM billing_ledger b WHERE b.workspace = w.workspace "
    f"AND b.sku = 'AWS-S3-API-CALLS' AND b.event_start = {_ISO_START})")

REPLAY_CONFLICTS_SQL = (
    "SELECT uuid, arg_min(workspace, (written_at, quantity)) AS workspace, arg_min(sku, (written_at, quantity)) AS sku, "
    "arg_min(event_start, (written_at, quantity)) AS event_start, "
    "CAST(count(*) AS BIGINT) AS n_copies, arg_min(quantity, (written_at, quantity)) AS first_quantity, "
    "arg_max(quantity, (written_at, quantity)) AS last_quantity "
    "FROM billing_ledger GROUP BY uuid HAVING count(DISTINCT quantity) >= 2")

REPEATED_LOG_RECORDS_SQL = (
    "SELECT line, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files "
    "FROM log_lines WHERE length(line) > 0 GROUP BY line HAVING count(*) > 1")

UNATTRIBUTED_REQUESTS_SQL = _W + (
    "SELECT l.log_date, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(l.bytessent), 0) AS BIGINT) AS bytes "
    "FROM access_logs l WHERE l.requestid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM workspaces w "
    "WHERE starts_with(l.key, w.workspace || '/') OR (instr(l.request_uri, 'prefix=' || w.workspace) > 0 "
    "AND instr(substr(l.request_uri, instr(l.request_uri, 'prefix=' || w.workspace) + length('prefix=' || w.workspace)), "
    "'/') > 0)) GROUP BY l.log_date")

STRICT_UNATTRIBUTED_REQUESTS_SQL = _W_STRICT + (
    "SELECT l.log_date, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(l.bytessent), 0) AS BIGINT) AS bytes "
    "FROM access_logs l WHERE l.requestid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM workspaces w "
    "WHERE starts_with(l.key, w.workspace || '/') OR contains(l.request_uri, 'prefix=' || w.workspace || '/') "
    "OR regexp_matches(l.request_uri, 'prefix=' || regexp_escape(w.workspace) || '%2[Ff].*/')) GROUP BY l.log_date")

# Credited lines by folder and request day, summed per SKU, with running totals over the folders.
USAGE_REVISIONS_SQL = _sql.events_sql_prefix(periods_cte=_sql.DAY_WINDOWS_CTE, placed_cte=_sql.TIME_ONLY_PLACED_CTE) + (
    ", changes AS (SELECT log_date, workspace, CAST(interval_start AS DATE) AS usage_date, 'AWS-S3-API-CALLS' AS sku, "
    "count(*) AS added FROM placed GROUP BY ALL "
    "UNION ALL SELECT p.log_date, p.workspace, CAST(p.interval_start AS DATE), "
    "'AWS-S3-DATA-TRANSFER-OUT-' || c.egress_class, coalesce(sum(p.bytessent), 0) FROM placed p "
    "JOIN classes c ON c.remoteip = p.remoteip WHERE p.rule = 'key' AND c.egress_class IS NOT NULL GROUP BY ALL) "
    "SELECT log_date, workspace, usage_date, sku, CAST(added AS BIGINT) AS added, "
    "CAST(sum(added) OVER seen AS BIGINT) AS total, row_number() OVER seen > 1 AS revised "
    "FROM changes WINDOW seen AS (PARTITION BY workspace, usage_date, sku ORDER BY log_date)")

LATE_DELIVERY_SHARE_SQL = _sql.with_ctes(
    _sql.PERIODS_CTE, _sql.PARSED_LINES_CTE,
    "counts AS (SELECT p.interval_start, count(*) AS n, "
    "sum(CASE WHEN timezone('UTC', l.delivered_at) > p.interval_end + INTERVAL 3 HOUR THEN 1 ELSE 0 END) AS late "
    "FROM parsed l JOIN periods p ON l.request_ts >= p.interval_start AND l.request_ts < p.interval_end "
    "GROUP BY ALL)") + (
    "SELECT p.interval_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(c.late, 0) AS BIGINT) AS n_late, "
    "CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0 ELSE c.late / c.n END AS late_share "
    "FROM periods p LEFT JOIN counts c ON c.interval_start = p.interval_start")

_HELD = ("SELECT o.snapshot_time, w.workspace, sum(coalesce(o.size, 0)) AS bytes "
         "FROM (SELECT DISTINCT * FROM object_inventory WHERE bucket = 'tenant-stores-prod') o "
         "JOIN workspaces w ON starts_with(o.key, w.workspace) GROUP BY ALL")
STORAGE_GROWTH_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, f"held AS ({_HELD})",
    "snaps AS (SELECT DISTINCT snapshot_time FROM object_inventory)",
    "series AS (SELECT w.workspace, s.snapshot_time, CAST(coalesce(h.bytes, 0) AS BIGINT) AS bytes "
    "FROM workspaces w CROSS JOIN snaps s LEFT JOIN held h ON h.workspace = w.workspace "
    "AND h.snapshot_time = s.snapshot_time)") + (
    "SELECT workspace, timezone('UTC', snapshot_time) AS snapshot_time, bytes, "
    "bytes - lag(bytes) OVER (PARTITION BY workspace ORDER BY snapshot_time) AS delta_bytes FROM series")

_SAMPLE_TEXT = "strftime(timezone('UTC', s.snapshot_time), '%Y-%m-%dT%H:%M:%S+00:00')"
_SAMPLE_UUID = _sql.uuid5_dns_sql(f"w.workspace || '-AWS-S3-STORAGE-' || {_SAMPLE_TEXT}")
STORAGE_SAMPLE_SERIES_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, f"held AS ({_HELD})",
    "snaps AS (SELECT DISTINCT snapshot_time FROM object_inventory)") + (
    f"SELECT {_SAMPLE_UUID} AS uuid, "
    f"{_SAMPLE_TEXT} AS sample_time, 'AWS-S3-STORAGE' AS sku, CAST(NULL AS VARCHAR) AS user, w.workspace, "
    "round_even(CAST(coalesce(h.bytes, 0) AS DOUBLE) / 1073741824, 6) AS rate "
    "FROM workspaces w CROSS JOIN snaps s LEFT JOIN held h ON h.workspace = w.workspace "
    "AND h.snapshot_time = s.snapshot_time")

STORAGE_SAMPLES_STRICT_SQL = _W_STRICT + (
    ", snap AS (SELECT max(snapshot_time) AS snapshot_time FROM object_inventory), "
    "held AS (SELECT w.workspace, sum(coalesce(o.size, 0)) AS bytes FROM (SELECT DISTINCT * FROM object_inventory "
    "WHERE bucket = 'tenant-stores-prod' AND snapshot_time = (SELECT snapshot_time FROM snap)) o "
    "JOIN workspaces w ON starts_with(o.key, w.workspace || '/') GROUP BY ALL) "
    f"SELECT {_SAMPLE_UUID} AS uuid, "
    f"{_SAMPLE_TEXT} AS sample_time, 'AWS-S3-STORAGE' AS sku, CAST(NULL AS VARCHAR) AS user, w.workspace, "
    "round_even(CAST(coalesce(h.bytes, 0) AS DOUBLE) / 1073741824, 6) AS rate "
    "FROM workspaces w CROSS JOIN snap s LEFT JOIN held h ON h.workspace = w.workspace")

SHARED_PREFIX_OVERCOUNT_SQL = _sql.BILLING_CTES + (
    ", strict_uri AS (SELECT * FROM uri_credits u WHERE contains(u.request_uri, 'prefix=' || u.workspace || '/') "
    "OR contains(u.request_uri, 'prefix=' || u.workspace || '%2F') "
    "OR contains(u.request_uri, 'prefix=' || u.workspace || '%2f')), "
    "loose AS (SELECT u.workspace, p.interval_start, count(*) AS n FROM uri_credits u JOIN periods p "
    "ON u.request_ts BETWEEN p.interval_start AND p.interval_end "
    "AND u.log_date BETWEEN CAST(p.interval_start AS DATE) AND CAST(p.interval_end AS DATE) GROUP BY ALL), "
    "tight AS (SELECT u.workspace, p.interval_start, count(*) AS n FROM strict_uri u JOIN periods p "
    "ON u.request_ts BETWEEN p.interval_start AND p.interval_end "
    "AND u.log_date BETWEEN CAST(p.interval_start AS DATE) AND CAST(p.interval_end AS DATE) GROUP BY ALL) "
    "SELECT l.workspace, l.interval_start, CAST(l.n AS BIGINT) AS uri_matches, "
    "CAST(coalesce(t.n, 0) AS BIGINT) AS strict_uri_matches, CAST(l.n - coalesce(t.n, 0) AS BIGINT) AS overcount "
    "FROM loose l LEFT JOIN tight t ON t.workspace = l.workspace AND t.interval_start = l.interval_start "
    "WHERE l.n - coalesce(t.n, 0) <> 0")

MISSED_LATE_REQUESTS_SQL = _sql.with_ctes(
    _sql.ACCESS_POINTS_CTE, _sql.STORES_CTE, _sql.WORKSPACES_CTE, _sql.PERIODS_CTE, _sql.PARSED_LINES_CTE,
    "logs AS (SELECT * FROM parsed)", _sql.CREDITS_CTE) + (
    "SELECT c.workspace, p.interval_start, CAST(count(*) AS BIGINT) AS missed_calls FROM credits c JOIN periods p "
    "ON c.request_ts BETWEEN p.interval_start AND p.interval_end "
    "AND NOT (c.log_date BETWEEN CAST(p.interval_start AS DATE) AND CAST(p.interval_end AS DATE)) GROUP BY ALL")

CLASSIFY_EGRESS_SQL = _sql.with_ctes(
    _sql.PREFIXES_CTE,
    _sql.classes_cte("(SELECT DISTINCT remoteip AS text FROM access_logs WHERE remoteip <> '-')")) + (
    "SELECT remoteip, egress_class FROM classes")

BILLABLE_TRANSFERS_SQL = _sql.TABLE_EVENTS_SQL_PREFIX + (
    "SELECT workspace, interval_start, remoteip, CAST(bytes AS BIGINT) AS bytes, egress_class FROM billable")

TRANSFER_BY_SKU_SQL = _sql.TABLE_EVENTS_SQL_PREFIX + (
    "SELECT workspace, interval_start, sku, bytes, quantity FROM transfer")

USAGE_BY_SKU_SQL = _sql.TABLE_EVENTS_SQL_PREFIX + (
    "SELECT workspace, interval_start, interval_end, sku, quantity FROM usage")

FORMAT_BILLING_EVENTS_SQL = _sql.TABLE_EVENTS_SQL_PREFIX + "SELECT * FROM events"

ACCESS_BILLING_EVENTS_SQL = _sql.LINES_EVENTS_SQL_PREFIX + "SELECT * FROM events"

IDEMPOTENT_REPLAY_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    "SELECT * FROM events e WHERE NOT EXISTS (SELECT 1 FROM billing_ledger b WHERE b.uuid = e.uuid)")

MONTHLY_USAGE_ROLLUP_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    "SELECT workspace, substr(event_start, 1, 7) AS month, sku, sum(quantity) AS quantity, "
    "CAST(count(*) AS BIGINT) AS n_events FROM events GROUP BY ALL")

TOP_INTERNET_EGRESS_WORKSPACES_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    "SELECT CAST(row_number() OVER (ORDER BY internet_gib DESC, workspace) AS INTEGER) AS rank, workspace, internet_gib "
    "FROM (SELECT workspace, sum(quantity) AS internet_gib FROM events "
    "WHERE sku = 'AWS-S3-DATA-TRANSFER-OUT-INTERNET' GROUP BY workspace) ORDER BY rank LIMIT 10")

LEDGER_DRIFT_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    ", first_copy AS (SELECT uuid, arg_min(workspace, (written_at, quantity)) AS workspace, "
    "arg_min(sku, (written_at, quantity)) AS sku, arg_min(event_start, (written_at, quantity)) AS event_start, "
    "arg_min(quantity, (written_at, quantity)) AS quantity FROM billing_ledger GROUP BY uuid) "
    "SELECT f.uuid, f.workspace, f.sku, f.event_start, f.quantity AS ledger_quantity, e.quantity AS recomputed_quantity "
    "FROM first_copy f LEFT JOIN events e ON e.uuid = f.uuid "
    "WHERE e.quantity IS NULL OR e.quantity <> f.quantity")

LATE_LOG_HOLDBACK_SQL = _sql.events_sql_prefix(
    credits_cte=_sql.LINE_CREDITS_CTE, placed_cte=_sql.HOLDBACK_PLACED_CTE) + "SELECT * FROM events"

HOURLY_ACCESS_BILLING_EVENTS_SQL = _sql.events_sql_prefix(periods_cte=_sql.HOURLY_PERIODS_CTE) + "SELECT * FROM events"

ACCESS_BILLING_EVENTS_STRICT_SQL = _sql.events_sql_prefix(
    stores_cte=_sql.STRICT_STORES_CTE, credits_cte=_sql.STRICT_LINE_CREDITS_CTE, placed_cte=_sql.HALF_OPEN_PLACED_CTE,
    calls_expr="count(DISTINCT (c.file_name, c.line_no))") + "SELECT * FROM events"

WORKSPACE_USAGE_REPORT_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    ", held AS (SELECT w.workspace, sum(coalesce(o.size, 0)) AS bytes FROM (SELECT DISTINCT * FROM object_inventory "
    "WHERE bucket = 'tenant-stores-prod' AND snapshot_time = (SELECT max(snapshot_time) FROM object_inventory)) o "
    "JOIN workspaces w ON starts_with(o.key, w.workspace) GROUP BY ALL) "
    "SELECT w.workspace, "
    "CAST(coalesce(sum(e.quantity) FILTER (WHERE e.sku = 'AWS-S3-API-CALLS'), 0) AS BIGINT) AS api_calls, "
    "coalesce(sum(e.quantity) FILTER (WHERE e.sku = 'AWS-S3-DATA-TRANSFER-OUT-REGION'), 0.0) AS region_gib, "
    "coalesce(sum(e.quantity) FILTER (WHERE e.sku = 'AWS-S3-DATA-TRANSFER-OUT-INTERREGION'), 0.0) AS interregion_gib, "
    "coalesce(sum(e.quantity) FILTER (WHERE e.sku = 'AWS-S3-DATA-TRANSFER-OUT-INTERNET'), 0.0) AS internet_gib, "
    "round_even(CAST(coalesce(any_value(h.bytes), 0) AS DOUBLE) / 1073741824, 6) AS storage_gib "
    "FROM workspaces w LEFT JOIN events e ON e.workspace = w.workspace LEFT JOIN held h ON h.workspace = w.workspace "
    "GROUP BY w.workspace")

MERGE_BILLING_EVENTS_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    ", first_copy AS (SELECT uuid, arg_min({'uuid': uuid, 'event_start': event_start, 'event_end': event_end, "
    "'sku': sku, 'user': \"user\", 'workspace': workspace, 'quantity': quantity, 'written_at': written_at}, "
    "(written_at, quantity)) AS r FROM billing_ledger GROUP BY uuid) "
    "SELECT r.uuid, r.event_start, r.event_end, r.sku, r.user, r.workspace, r.quantity, "
    "timezone('UTC', r.written_at) AS written_at FROM first_copy "
    "UNION ALL SELECT e.*, TIMESTAMP '2025-03-01 04:00:00' AS written_at FROM events e "
    "WHERE NOT EXISTS (SELECT 1 FROM billing_ledger b WHERE b.uuid = e.uuid)")

RESTATE_PERIODS_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    ", restated AS (SELECT * FROM (VALUES ('2025-02-10T00:00:00+00:00'), ('2025-02-11T00:00:00+00:00'), "
    "('2025-02-12T00:00:00+00:00')) t(s)) "
    "SELECT uuid, event_start, event_end, sku, \"user\", workspace, quantity, timezone('UTC', written_at) AS written_at "
    "FROM billing_ledger WHERE event_start NOT IN (SELECT s FROM restated) "
    "UNION ALL SELECT e.*, TIMESTAMP '2025-03-01 04:00:00' AS written_at FROM events e "
    "WHERE e.event_start IN (SELECT s FROM restated)")

CATCH_UP_BACKFILL_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    ", billed_pairs AS (SELECT DISTINCT workspace, event_start FROM billing_ledger WHERE sku = 'AWS-S3-API-CALLS'), "
    "due AS (SELECT e.*, greatest(0, CAST(ceil(epoch(CAST(e.event_end AS TIMESTAMPTZ) - TIMESTAMPTZ '2025-02-22 01:00:00+00') "
    "/ 86400.0) AS INTEGER)) AS k FROM events e WHERE NOT EXISTS (SELECT 1 FROM billed_pairs b "
    "WHERE b.workspace = e.workspace AND b.event_start = e.event_start)) "
    "SELECT uuid, event_start, event_end, sku, \"user\", workspace, quantity, "
    "TIMESTAMP '2025-02-22 04:00:00' + k * INTERVAL 1 DAY AS billed_as_of FROM due WHERE k <= 7")

_CYCLE_SAMPLE_UUID = _sql.uuid5_dns_sql("w.workspace || '-AWS-S3-STORAGE-' || s.t")
METERING_CYCLE_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    ", held AS (SELECT w.workspace, sum(coalesce(o.size, 0)) AS bytes FROM (SELECT DISTINCT * FROM object_inventory "
    "WHERE bucket = 'tenant-stores-prod' AND snapshot_time = (SELECT max(snapshot_time) FROM object_inventory)) o "
    "JOIN workspaces w ON starts_with(o.key, w.workspace) GROUP BY ALL), "
    "stamp AS (SELECT strftime(max(timezone('UTC', snapshot_time)), '%Y-%m-%dT%H:%M:%S+00:00') AS t FROM object_inventory) "
    "SELECT 'event' AS record, uuid, workspace, sku, event_start AS start_time, event_end AS end_time, quantity "
    "FROM events WHERE event_start >= '2025-02-26' "
    f"UNION ALL SELECT 'sample' AS record, {_CYCLE_SAMPLE_UUID} AS uuid, "
    "w.workspace, 'AWS-S3-STORAGE' AS sku, s.t AS start_time, CAST(NULL AS VARCHAR) AS end_time, "
    "round_even(CAST(coalesce(h.bytes, 0) AS DOUBLE) / 1073741824, 6) AS quantity "
    "FROM workspaces w CROSS JOIN stamp s LEFT JOIN held h ON h.workspace = w.workspace")

REGISTER_LOG_TABLE_SQL = _sql.with_ctes(_sql.PARSED_LINES_CTE) + (
    "SELECT log_date, CAST(count(*) AS BIGINT) AS n_rows FROM parsed GROUP BY log_date")

INGEST_NEW_LOG_FILES_SQL = _sql.with_ctes(_sql.PARSED_LINES_CTE) + (
    f"SELECT file_name, line_no, {_LOG_COLS}, log_date, request_ts FROM parsed "
    "WHERE delivered_at > TIMESTAMPTZ '2025-02-20 00:00:00+00'")

READ_OBJECT_INVENTORY_SQL = (
    "SELECT DISTINCT timezone('UTC', snapshot_time) AS snapshot_time, bucket, key, size, "
    "timezone('UTC', last_modified) AS last_modified, storage_class FROM object_inventory")

WRITE_BILLING_EVENTS_SQL = _sql.LINES_EVENTS_SQL_PREFIX + (
    "SELECT *, CAST(substr(event_start, 1, 10) AS DATE) AS event_date FROM events")

WRITE_STORAGE_SAMPLES_SQL = storage.STORAGE_SAMPLES_CTES + (
    ", samples AS (" + storage.STORAGE_SAMPLES_SELECT + ") "
    "SELECT *, CAST(substr(sample_time, 1, 10) AS DATE) AS sample_date FROM samples")

BILLING_MODE_DIFFERENCES_SQL = (
    "SELECT coalesce(d.workspace, s.workspace) AS workspace, coalesce(d.event_start, s.event_start) AS event_start, "
    "coalesce(d.sku, s.sku) AS sku, d.quantity AS default_quantity, s.quantity AS strict_quantity "
    f"FROM ({ACCESS_BILLING_EVENTS_SQL}) d FULL OUTER JOIN ({ACCESS_BILLING_EVENTS_STRICT_SQL}) s "
    "ON d.workspace = s.workspace AND d.event_start = s.event_start AND d.sku = s.sku "
    "WHERE d.quantity IS DISTINCT FROM s.quantity")

STREAM_INGEST_ACCESS_LOGS_SQL = PARSE_ACCESS_LOGS_SQL

STREAM_ACCESS_BILLING_EVENTS_SQL = LATE_LOG_HOLDBACK_SQL

STREAM_USAGE_WINDOWS_SQL = _sql.events_sql_prefix(
    periods_cte=_sql.DAY_WINDOWS_CTE, placed_cte=_sql.TIME_ONLY_PLACED_CTE) + (
    "SELECT workspace, interval_start AS window_start, interval_end AS window_end, sku, quantity FROM usage "
    "WHERE sku <> 'AWS-S3-API-CALLS' OR quantity > 0")

FORMAT_STORAGE_SAMPLES_SQL = storage.STORAGE_SAMPLES_CTES + " " + storage.STORAGE_SAMPLES_SELECT.replace(
    "LEFT JOIN held h", "JOIN held h")

UNCLASSIFIABLE_ADDRESSES_SQL = _sql.with_ctes(
    _sql.address_cte("addrs", "(SELECT DISTINCT remoteip AS text FROM access_logs WHERE remoteip <> '-')")) + (
    "SELECT l.remoteip, CAST(count(*) AS BIGINT) AS n_rows FROM access_logs l JOIN addrs a ON a.text = l.remoteip "
    "WHERE a.family IS NULL GROUP BY l.remoteip")

APPROX_DISTINCT_CLIENTS_SQL = _sql.BILLING_CTES + (
    "SELECT workspace, interval_start, CAST(count(DISTINCT remoteip) AS DOUBLE) AS approx_clients FROM placed "
    "WHERE rule = 'key' AND remoteip <> '-' GROUP BY ALL")
