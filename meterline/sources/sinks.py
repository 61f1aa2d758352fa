"""Output sinks for billing events and storage samples.

Each sink is a Parquet table partitioned by day.  Writes append only ids the
sink does not hold yet, so repeating a write (a retried run) changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.errors import AnalysisException

from meterline.schemas import BILLING_EVENT_SCHEMA, STORAGE_SAMPLE_SCHEMA

BILLING_SINK_SCHEMA = StructType(BILLING_EVENT_SCHEMA.fields + [StructField("event_date", DateType())])
SAMPLE_SINK_SCHEMA = StructType(STORAGE_SAMPLE_SCHEMA.fields + [StructField("sample_date", DateType())])


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The sink's rows, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


def append_new(rows: DataFrame, path: str, schema: StructType, partition: str, days: list[date] | None,
               key: str = "uuid") -> DataFrame:
    """Append rows whose ``key`` the sink lacks.

    A uuid fixes its event or sample time, hence its day, so only the day
    partitions being written (``days``, found from the rows if not given) are
    read to check for copies.
    """
    spark = rows.sparkSession
    if days is None:
        days = [r[0] for r in rows.select(partition).distinct().collect()]
    existing = read_sink(spark, path, schema).where(F.col(partition).isin(*days))
    fresh = rows.dropDuplicates([key]).join(existing.select(key), key, "left_anti")
    fresh.select(*schema.fieldNames()).write.mode("append").partitionBy(partition).parquet(path)
    return read_sink(spark, path, schema)


def write_billing_events(events: DataFrame, path: str, days: list[date] | None = None) -> DataFrame:
    """Append new billing events to the sink at ``path``, partitioned by the UTC day of
    ``event_start``; returns the sink's content."""
    dated = events.withColumn("event_date", F.to_date(F.to_timestamp(F.col("event_start"))))
    return append_new(dated, path, BILLING_SINK_SCHEMA, "event_date", days)


def write_storage_samples(samples: DataFrame, path: str, days: list[date] | None = None) -> DataFrame:
    """Append new storage samples to their own sink, partitioned by the UTC day of
    ``sample_time``; returns the sink's content."""
    dated = samples.withColumn("sample_date", F.to_date(F.to_timestamp(F.col("sample_time"))))
    return append_new(dated, path, SAMPLE_SINK_SCHEMA, "sample_date", days)
