"""Windowed usage of a stream with very late and wrongly dated lines."""

from pyspark.sql import functions as F

from meterline import jobs
from meterline.operators.attribution import credit_requests
from meterline.operators.workspaces import name_lengths
from meterline.schemas import LOG_LINE_SCHEMA
from meterline.session import fresh_dir
from meterline.settings import SKU_API_CALLS
from meterline.sources.access_logs import parse_access_logs
from meterline.streaming.usage_windows import read_usage_windows, run_usage_windows


def test_a_line_from_a_wrong_clock_costs_no_other_line(spark, data_dir):
    t = jobs.Tables(spark, str(data_dir / "sf0.001"))
    lines = t.log_lines.select(*LOG_LINE_SCHEMA.fieldNames())
    workspaces = t.workspaces()
    landing, out, checkpoint = (fresh_dir(spark, name) for name in ("landing", "windows", "checkpoint"))
    # Invented for the test: one credited line dated ten years ahead arrives first.
    dated = lines.where("line like '%/Feb/2025:%' and line like '%REST.GET.OBJECT%'").limit(20)
    dated = dated.withColumn("line", F.regexp_replace("line", "/Feb/2025:", "/Feb/2035:"))
    dated.coalesce(1).write.mode("append").parquet(landing)
    run_usage_windows(spark, landing, workspaces, out, checkpoint)
    lines.repartition(3).write.mode("append").parquet(landing)
    for _ in range(2):
        run_usage_windows(spark, landing, workspaces, out, checkpoint)
    got = read_usage_windows(spark, out, t.ip_ranges, t.settings.home_region).where(F.col("sku") == SKU_API_CALLS)

    def calls(part):
        logs = parse_access_logs(part).where("request_ts is not null")
        credited = credit_requests(logs, workspaces, name_lengths(workspaces))
        return credited.agg(F.sum(F.col("by_key").cast("int") + F.col("by_uri").cast("int"))).first()[0] or 0

    ahead = F.col("window_start") > "2030-01-01"
    assert got.where(~ahead).agg(F.sum("quantity")).first()[0] == calls(lines)
    assert (got.where(ahead).agg(F.sum("quantity")).first()[0] or 0) == calls(spark.read.parquet(landing)) - calls(lines)
