"""Plan shapes: joins have equality keys, nothing runs in Python, scans are pruned."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meterline import jobs
from meterline.operators.periods import Periods, billing_grid
from meterline.operators.usage import zero_fill_usage

JOBS = ["access_billing_events_strict", "format_billing_events", "api_call_counts", "attribute_list_calls",
        "classify_egress", "storage_samples_strict", "unattributed_requests", "missed_late_requests",
        "shared_prefix_overcount", "late_log_holdback", "storage_growth", "hourly_access_billing_events"]

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_nested_loops_or_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_log_scan_reads_two_columns_of_its_day_folders(spark, data_dir):
    t = jobs.Tables(spark, str(data_dir / "sf0.001"))
    from meterline.plans.billing import parsed_lines_for

    plan = _plan(parsed_lines_for(t.log_lines, t.periods()))
    assert "ReadSchema: struct<log_day:string,line:string>" in plan
    assert "GreaterThanOrEqual(log_day,2025/02/01)" in plan and "LessThanOrEqual(log_day,2025/03/01)" in plan


def test_credits_use_a_broadcast_hash_join(spark, data_dir):
    plan = _plan(jobs.api_call_counts(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["zero_fill_usage", "usage_by_sku"])
def test_the_billing_grid_is_laid_out_after_the_last_aggregate_of_calls(spark, data_dir, name):
    """An aggregate over the grid would hold every workspace and period in memory."""
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    [grid] = [at for at, line in enumerate(lines) if "Generate inline" in line]
    assert not any("Aggregate" in line for line in lines[:grid])
    assert "collect_list" in "".join(lines[grid:])


def test_zero_filled_calls_keep_counts_and_add_idle_workspaces(spark):
    day = timedelta(days=1)
    periods = Periods(datetime(2025, 2, 1, tzinfo=timezone.utc), day, 3)
    workspaces = spark.createDataFrame([("a",), ("b",)], "workspace string")
    calls = billing_grid(workspaces.where("workspace = 'a'"), periods, "bucket").where(
        F.dayofmonth("interval_start") == 2).withColumn("total_api_calls", F.lit(5).cast("long"))
    got = zero_fill_usage(calls, workspaces, periods, "bucket")
    assert sorted((r[0], r[1], r[2]) for r in got.select(
        "workspace", F.dayofmonth("interval_start"), "total_api_calls").collect()) == [
        ("a", 1, 0), ("a", 2, 5), ("a", 3, 0), ("b", 1, 0), ("b", 2, 0), ("b", 3, 0)]
    assert got.where(F.col("interval_end") - F.col("interval_start") != F.expr("INTERVAL 1 DAY")).count() == 0
    assert zero_fill_usage(calls.limit(0), workspaces, Periods(periods.first, day, 0), "bucket").count() == 0
