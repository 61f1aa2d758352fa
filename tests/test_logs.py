"""Log-line parsing against a Python reading of the same record pattern."""

import re
from datetime import date

from pyspark.sql import functions as F

from meterline.schemas import ACCESS_LOG_COLUMNS
from meterline.sources.access_logs import (
    LINE_PATTERN, parse_access_logs, register_log_table, rejected_log_lines, store_log_lines,
)

PY_PATTERN = re.compile(LINE_PATTERN, re.S)


def _expected(line):
    m = PY_PATTERN.match(line)
    if not m:
        return None
    out = {}
    for i, name in enumerate(ACCESS_LOG_COLUMNS, start=1):
        v = m.group(i)
        if name in ("bytessent", "objectsize"):
            v = int(v) if v and v.isdigit() and int(v) < 2 ** 63 else None
        elif name == "accesspointarn":
            v = v or None
        out[name] = v
    return out


REC = ('owner ws-bucket [02/Feb/2025:12:10:00 +0000] 3.8.0.146 user R1 REST.GET.OBJECT ws1/a "GET /ws1/a HTTP/1.1" '
       '200 - 8388608 8388608 12 11 "-" "demo/1.0 (x y)" - host SigV4 cipher AuthHeader s3.example.com TLSv1.3')


def _lines(spark, texts):
    rows = [(f"f{i}", "2025/02/02", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, log_day string, line_no int, line string").withColumn(
        "delivered_at", F.current_timestamp())


def test_record_shapes(spark):
    # Made-up log lines: a record with 24, 25 and 27 fields, a trailing space, junk and a bad date.
    texts = [REC, REC + " arn:aws:s3:eu-west-2:1:accesspoint/x", REC + " arn extra1 extra2", REC + " ",
             "not a log line", "", REC.replace("[02/Feb/2025", "[29/Feb/2025"), REC[:80],
             REC.replace('"demo/1.0 (x y)"', '"a \\u001f b"'), REC.replace(" 8388608 8388608", " - 12x")]
    parsed = {r.line_no: r for r in parse_access_logs(_lines(spark, texts)).collect()}
    rejected = {r.line_no for r in rejected_log_lines(_lines(spark, texts)).collect()}
    for i, text in enumerate(texts, start=1):
        exp = _expected(text)
        if exp is None:
            assert i in rejected and i not in parsed
            continue
        assert i in parsed and i not in rejected
        got = parsed[i].asDict()
        for k, v in exp.items():
            assert got[k] == v, (i, k)
        assert got["log_date"] == date(2025, 2, 2)
    assert parsed[2].accesspointarn == "arn:aws:s3:eu-west-2:1:accesspoint/x"
    assert parsed[3].accesspointarn == "arn" and parsed[4].accesspointarn is None
    assert parsed[7].request_ts is None and parsed[1].request_ts is not None
    assert parsed[10].bytessent is None and parsed[10].objectsize is None


def test_every_line_of_the_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(str(data_dir / folder / "log_lines.parquet"))
        parsed = {(r.file_name, r.line_no): r.asDict() for r in parse_access_logs(lines).collect()}
        rejected = {(r.file_name, r.line_no) for r in rejected_log_lines(lines).collect()}
        for r in lines.collect():
            key = (r.file_name, r.line_no)
            exp = _expected(r.line) if r.line is not None else None
            if exp is None:
                assert key in rejected
            else:
                got = parsed[key]
                assert all(got[k] == v for k, v in exp.items()), key
        assert len(parsed) + len(rejected) == lines.count()


def test_incremental_ingest_advances_its_cursor(spark, data_dir, tmp_path):
    from datetime import datetime, timezone

    from meterline.sources.access_logs import ingest_new_log_files, read_ingested

    lines = spark.read.parquet(str(data_dir / "odd" / "log_lines.parquet"))
    table = str(tmp_path / "logs")
    start = datetime(2025, 2, 20, tzinfo=timezone.utc)
    early = lines.where(F.col("delivered_at") <= F.lit(datetime(2025, 2, 25, tzinfo=timezone.utc)))
    first, cursor1 = ingest_new_log_files(early, table, start)
    second, cursor2 = ingest_new_log_files(lines, table, start)
    third, cursor3 = ingest_new_log_files(lines, table, start)
    assert third.count() == 0 and cursor3 == cursor2 and cursor1 <= cursor2
    expected = parse_access_logs(lines.where(F.col("delivered_at") > F.lit(start))).count()
    assert first.count() + second.count() == expected == read_ingested(spark, table).count()


def test_ingest_repeats_a_stopped_run_and_accepts_an_empty_one(spark, tmp_path):
    from datetime import datetime, timezone

    from meterline.sources.access_logs import ingest_new_log_files, read_ingested

    table, start = str(tmp_path / "logs"), datetime(2025, 2, 1, tzinfo=timezone.utc)
    lines = _lines(spark, [REC] * 3).withColumn("delivered_at", F.lit(datetime(2025, 2, 3, tzinfo=timezone.utc)))
    later = datetime(2025, 2, 4, tzinfo=timezone.utc)
    assert ingest_new_log_files(lines, table, later)[1] == later
    assert read_ingested(spark, table).count() == 0
    # Records of a run that stopped before it recorded its batch.
    part = parse_access_logs(lines.limit(2)).withColumn("batch", F.lit("stopped"))
    part.write.partitionBy("log_date", "batch").parquet(f"{table}/records")
    assert read_ingested(spark, table).count() == 0
    for _ in range(2):
        ingest_new_log_files(lines, table, start)
        assert sorted(r.line_no for r in read_ingested(spark, table).collect()) == [1, 2, 3]


def test_one_stored_parse_holds_records_and_rejects(spark, tmp_path):
    # Made-up lines: a record, junk, a missing line, and a record with a separator character and no key.
    odd = REC.replace("owner", "own\x1fer").replace(" ws1/a ", "  ")
    lines = _lines(spark, [REC, "junk", None, odd])
    records, rejects = store_log_lines(lines, str(tmp_path / "parsed"))
    assert sorted(records.collect()) == sorted(parse_access_logs(lines).collect())
    assert {r.line_no: (r.bucket_owner, r.key) for r in records.collect()} == {1: ("owner", "ws1/a"), 4: ("own\x1fer", "")}
    assert {(r.line_no, r.line) for r in rejects.collect()} == {(2, "junk"), (3, None)}
    empty = store_log_lines(lines.limit(0), str(tmp_path / "empty"))
    assert [part.count() for part in empty] == [0, 0]


def test_log_table_is_replaced(spark, tmp_path):
    for run, texts in enumerate([[REC] * 3, [REC]]):
        table = register_log_table(spark, _lines(spark, texts), "replaced_logs", str(tmp_path / str(run)))
        assert table.count() == len(texts)
