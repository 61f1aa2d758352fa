"""Reading the metering tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` with the schema stored in the files."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
