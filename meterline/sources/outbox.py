"""An outbox of keyed JSON messages, one folder per topic, for whatever carries them on.

A message's key is the uuid of its record.  Publishing adds only keys that the
topic lacks, so a repeated run adds nothing and a run after a stop adds the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.schemas import BILLING_EVENT_COLUMNS, STORAGE_SAMPLE_COLUMNS
from meterline.sources.sinks import append_new, read_sink

EVENT_TOPIC = "billing-events"
SAMPLE_TOPIC = "billing-events-consumption-rate-samples"

MESSAGE_SCHEMA = (
    StructType().add("message_key", "string").add("value", "string").add("workspace", "string").add("sku", "string")
    .add("start_time", "string").add("amount", "double").add("start_date", "date"))


def _messages(records: DataFrame, columns: list[str], start: str, amount: str) -> DataFrame:
    # Fields without a value are written as null, so every message has all fields.
    value = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return records.select(
        F.col("uuid").alias("message_key"), value.alias("value"), "workspace", "sku", F.col(start).alias("start_time"),
        F.col(amount).alias("amount"), F.to_date(F.to_timestamp(start)).alias("start_date"))


def event_messages(events: DataFrame) -> DataFrame:
    """One message per billing event."""
    return _messages(events, BILLING_EVENT_COLUMNS, "event_start", "quantity")


def sample_messages(samples: DataFrame) -> DataFrame:
    """One message per storage sample."""
    return _messages(samples, STORAGE_SAMPLE_COLUMNS, "sample_time", "rate")


def publish(messages: DataFrame, path: str, topic: str, days: list[date] | None = None) -> None:
    """Add the messages whose key ``topic`` does not hold; ``days`` are their start days, found if not given."""
    append_new(messages, f"{path}/{topic}", MESSAGE_SCHEMA, "start_date", days, key="message_key")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """All messages of both topics."""
    topics = [read_sink(spark, f"{path}/{topic}", MESSAGE_SCHEMA).select(F.lit(topic).alias("topic"), "*")
              for topic in (EVENT_TOPIC, SAMPLE_TOPIC)]
    return topics[0].unionByName(topics[1]).drop("start_date")
