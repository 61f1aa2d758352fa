"""The log records behind billing events, so that a disputed charge can be checked line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.ids import event_id
from meterline.functions.timefmt import iso_utc
from meterline.operators.attribution import RULE_KEY, attributed_requests
from meterline.operators.egress import EgressClassifier
from meterline.operators.periods import Periods
from meterline.plans.billing import BillingRules, metered_requests
from meterline.session import broadcast_if_small, shared_dir
from meterline.settings import SKU_API_CALLS, TRANSFER_SKUS

# Bytes of a classified address in a broadcast, counted generously.
ADDRESS_BYTES = 100


def classify_clients(records: DataFrame, classifier: EgressClassifier) -> DataFrame:
    """The transfer SKU of each distinct client address (``client``, ``transfer_sku``)."""
    clients = records.where("remoteip is not null and remoteip != '-'").select("remoteip").distinct()
    sku = F.create_map(*[F.lit(text) for pair in TRANSFER_SKUS.items() for text in pair])[F.col("egress_class")]
    classified = classifier.classify(clients, "remoteip").where("egress_class is not null")
    return classified.select(F.col("remoteip").alias("client"), sku.alias("transfer_sku"))


def billing_evidence(records: DataFrame, workspaces: DataFrame, classifier: EgressClassifier, periods: Periods) -> DataFrame:
    """One row per billing event and match that it counts.

    ``records`` are parsed log lines with ``file_name`` and ``line_no``.  A call
    event's quantity is its number of rows.  A transfer event's quantity is the
    GiB of its summed ``bytes``.  Records are not grouped: they meet only the
    workspaces and the distinct client addresses, so a busy workspace is spread
    like any other.
    """
    shared_dir(records.sparkSession)
    matches = attributed_requests(metered_requests(records, workspaces, periods, BillingRules()))
    clients = classify_clients(records, classifier).checkpoint()
    known = matches.join(broadcast_if_small(clients, ADDRESS_BYTES * clients.count()), F.col("remoteip") == F.col("client"), "left")
    call = F.struct(F.lit(SKU_API_CALLS).alias("sku"), F.lit(None).cast("long").alias("bytes"))
    transfer = F.struct(F.col("transfer_sku").alias("sku"), F.coalesce("bytessent", F.lit(0)).alias("bytes"))
    is_transfer = (F.col("rule") == RULE_KEY) & F.col("transfer_sku").isNotNull()
    counted = known.withColumn("counted", F.explode(F.when(is_transfer, F.array(call, transfer)).otherwise(F.array(call))))
    start = iso_utc(F.col("interval_start"))
    return counted.select(
        event_id(F.col("workspace"), F.col("counted.sku"), start).alias("uuid"),
        "workspace", "counted.sku", start.alias("event_start"), "file_name", "line_no", "rule", "request_ts", "remoteip",
        "counted.bytes")
