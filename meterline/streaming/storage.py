"""Streaming storage samples: inventory snapshots to one sample per workspace and snapshot.

Every file holds whole snapshots.  Samples are appended by id, which names
workspace and snapshot time, so a snapshot that arrives again or a batch that is
repeated after a stop adds nothing, and files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.storage import snapshot_times
from meterline.plans.storage import storage_sample_series
from meterline.schemas import INVENTORY_SCHEMA
from meterline.sources.sinks import SAMPLE_SINK_SCHEMA, read_sink, write_storage_samples


def run_storage_samples(spark: SparkSession, landing: str, workspaces: DataFrame, bucket: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> None:
    """Sample every snapshot file now in ``landing`` that earlier runs did not, then stop.

    ``checkpoint`` remembers the files read.  A snapshot without objects of
    ``bucket`` gives each workspace 0.0.
    """

    def sample(inventory: DataFrame, _: int) -> None:
        snapshots = snapshot_times(inventory)
        series = storage_sample_series(inventory, workspaces, bucket, snapshots)
        write_storage_samples(series, sink, sorted({when.date() for when in snapshots}))

    files = spark.readStream.schema(INVENTORY_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = files.writeStream.foreachBatch(sample).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_storage_samples(spark: SparkSession, sink: str) -> DataFrame:
    """All samples written so far."""
    return read_sink(spark, sink, SAMPLE_SINK_SCHEMA).drop("sample_date")
