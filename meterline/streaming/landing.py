"""Reading a landing folder of delivered log files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import LOG_LINE_SCHEMA


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int) -> DataFrame:
    """Delivered lines as a stream with the fixed line schema, oldest files first."""
    return (spark.readStream.schema(LOG_LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))
