"""Storage samples from snapshot files that arrive late, twice or out of order."""

from datetime import datetime

from meterline.plans.storage import storage_sample_series
from meterline.schemas import INVENTORY_SCHEMA
from meterline.session import fresh_dir
from meterline.streaming.storage import read_storage_samples, run_storage_samples

GIB = 1 << 30


def test_order_repeats_and_restarts_change_nothing(spark):
    snapshots = {
        day: [(datetime(2025, 2, day, 1), "b", f"team/{at}", day * GIB) for at in range(day)] + [(datetime(2025, 2, day, 1), "c", "team/x", GIB)]
        for day in (1, 2, 3)
    }
    snapshots[4] = [(datetime(2025, 2, 4, 1), "c", "team/x", GIB)]  # nothing in the bucket
    workspaces = spark.createDataFrame([("team",), ("idle",)], "workspace string")
    landing, sink, checkpoint = (fresh_dir(spark, name) for name in ("snapshots", "samples", "progress"))

    def deliver(*days):
        rows = [row for day in days for row in snapshots[day]]
        spark.createDataFrame(rows, INVENTORY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run(progress):
        run_storage_samples(spark, landing, workspaces, "b", sink, progress)
        return sorted(tuple(row) for row in read_storage_samples(spark, sink).drop("user").collect())

    deliver(3)
    deliver(1, 3)  # the third again, with another
    first = run(checkpoint)
    assert {(row[3], row[1][:10], row[4]) for row in first} == {
        ("team", "2025-02-01", 1.0), ("idle", "2025-02-01", 0.0), ("team", "2025-02-03", 9.0), ("idle", "2025-02-03", 0.0)}
    deliver(2, 4)
    assert len(run(checkpoint)) == 8
    # Progress was lost: every file is read again.
    again = run(fresh_dir(spark, "progress"))
    whole = spark.createDataFrame([row for rows in snapshots.values() for row in rows], INVENTORY_SCHEMA)
    assert again == sorted(tuple(row) for row in storage_sample_series(whole, workspaces, "b").drop("user").collect())
