"""Tables that take the rows of an attempt whole or not at all, and know how each attempt ended.

A table is a folder.  An attempt at a task writes its rows to a new folder inside
and then records its outcome.  Readers see only attempts that succeeded, so what a
stopped or failed attempt left behind counts for nothing and stays where it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterline.settings import utc
from meterline.sources.sinks import read_sink

# ``task`` names what was attempted, ``at`` is the attempt's time, ``error`` is null after a success.
OUTCOME_SCHEMA = (
    StructType().add("attempt", "string").add("task", "string").add("at", "timestamp").add("error", "string"))
ERROR_CHARS = 1000


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """How every attempt on the table at ``path`` ended."""
    return read_sink(spark, f"{path}/outcomes", OUTCOME_SCHEMA)


def is_done(spark: SparkSession, path: str, task: str) -> bool:
    """Whether an attempt at ``task`` has succeeded."""
    return not read_outcomes(spark, path).where((F.col("task") == task) & F.col("error").isNull()).isEmpty()


def write_attempt(spark: SparkSession, path: str, task: str, at: datetime, make_rows: Callable[[], DataFrame]) -> None:
    """Write the rows of one attempt and record its outcome; an error is recorded and raised again."""
    attempt = uuid.uuid4().hex

    def record(error: str | None) -> None:
        values = zip(OUTCOME_SCHEMA, (attempt, task, utc(at), error))
        outcome = spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in values])
        outcome.write.mode("append").parquet(f"{path}/outcomes")

    try:
        make_rows().write.parquet(f"{path}/rows/attempt={attempt}")
    except Exception as err:
        record(f"{type(err).__name__}: {err}"[:ERROR_CHARS])
        raise
    record(None)


def read_done(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all successful attempts, with their ``task`` and ``at``."""
    done = read_outcomes(spark, path).where("error is null").drop("error")
    rows = read_sink(spark, f"{path}/rows", StructType([*schema.fields, StructField("attempt", StringType())]))
    return rows.join(done, "attempt").drop("attempt")
