"""The evidence of billing events adds up to them."""

import pytest
from pyspark.sql import functions as F

from meterline import jobs
from meterline.functions.units import bytes_to_gib


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_rows_add_up_to_every_event(spark, data_dir, size):
    evidence = jobs.billing_evidence(spark, str(data_dir / size)).checkpoint()
    counted = F.when(F.col("sku") == "AWS-S3-API-CALLS", F.count("*")).otherwise(bytes_to_gib(F.sum("bytes")))
    sums = {r.uuid: r.quantity for r in evidence.groupBy("uuid", "sku").agg(counted.cast("double").alias("quantity")).collect()}
    events = {r.uuid: r for r in jobs.access_billing_events(spark, str(data_dir / size)).collect()}
    assert sums and sums.keys() <= events.keys()
    assert {uuid: event.quantity for uuid, event in events.items() if uuid in sums} == sums
    assert all(event.quantity == 0 and event.sku == "AWS-S3-API-CALLS" for uuid, event in events.items() if uuid not in sums)
    named = evidence.select("uuid", "workspace", "sku", "event_start").distinct().collect()
    assert all((r.workspace, r.sku, r.event_start) == tuple(events[r.uuid][x] for x in ("workspace", "sku", "event_start")) for r in named)
