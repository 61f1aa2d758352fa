"""Times read back to the driver on machines outside UTC."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

SCRIPT = """
import sys, tempfile
from datetime import datetime, timezone
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterline-zones-")).getOrCreate())
from meterline import jobs
from meterline.operators.storage import snapshot_times
from meterline.session import fresh_dir
from meterline.sources.access_logs import ingest_new_log_files, read_ingested
t = jobs.Tables(spark, sys.argv[1])
assert snapshot_times(t.object_inventory)[-1] == datetime(2025, 3, 1, 1, tzinfo=timezone.utc)
path = fresh_dir(spark, "ingested")
first = datetime(2025, 2, 20, tzinfo=timezone.utc)
early = t.log_lines.where("delivered_at < '2025-02-25'")
ingest_new_log_files(early, path, first)
for _ in range(2):
    ingest_new_log_files(t.log_lines, path, first)
whole = fresh_dir(spark, "whole")
ingest_new_log_files(t.log_lines, whole, first)
assert read_ingested(spark, path).count() == read_ingested(spark, whole).count() > 0
print("events", jobs.catch_up_backfill(spark, sys.argv[1]).count())
"""


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_jobs_agree_in_every_zone(spark, data_dir, zone):
    folder = str(data_dir / "sf0.001")
    root = str(Path(__file__).resolve().parents[1])
    env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SCRIPT, folder], env=env, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    from meterline import jobs

    assert f"events {jobs.catch_up_backfill(spark, folder).count()}" in run.stdout
