"""Whole jobs write the outputs their users read."""

from __future__ import annotations

import glob
import os

from fourfold.operators import text as text_ops
from fourfold.plans import logs, text


def _lines_of(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out += open(f, encoding="utf-8").read().splitlines()
    return out


def _latest(base, name):
    runs = glob.glob(os.path.join(base, "fourfold", name, "*"))
    return max(runs, key=os.path.getmtime)


def _base(spark):
    from fourfold.sources.sinks import checkpoint_base

    return checkpoint_base(spark).replace("file:", "")


def test_strict_report_text_has_four_sections(spark, sf0001):
    rows = logs.access_log_report(spark, sf0001).collect()
    lines = _lines_of(os.path.join(_latest(_base(spark), "access_log_report"), "report"))
    heads = [ln for ln in lines if ln.startswith("== ")]
    assert heads == ["== top_urls ==", "== status ==", "== top_ips ==", "== hourly =="]
    assert len(lines) == len(rows) + 4
    hourly = lines[lines.index("== hourly ==") + 1:]
    assert all(ln[2:7] == ":00: " for ln in hourly)


def test_lenient_job_writes_four_parquet_reports(spark, sf0001):
    result = logs.access_log_spark_report(spark, sf0001)
    folder = _latest(_base(spark), "access_log_spark_report")
    assert sorted(os.listdir(folder)) == ["counts", "hourly", "hourly_unique_ips", "status", "top_urls"]
    counts = {r["report"]: r["n"] for r in result.groupBy("report").count().withColumnRenamed("count", "n").collect()}
    assert counts["top_urls"] == 10 and counts["hourly"] <= 24


def test_alpha_sql_form_equals_dataframe_form(spark, sf0001):
    from fourfold.sources.tables import read_table

    lines = read_table(spark, sf0001, "text_lines")
    a = sorted(map(tuple, text.alpha_word_count_sql(lines).collect()))
    b = sorted(map(tuple, text_ops.word_count(lines, "alpha", ordered=False).collect()))
    assert a == b


def test_loading_log_lines_again_adds_nothing(spark, odd, tmp_path):
    from fourfold.sources.tables import read_table

    lines = read_table(spark, odd, "access_lines")
    target = str(tmp_path / "log")

    def stored():
        return [spark.read.parquet(os.path.join(target, name)).count() for name in ("requests", "quarantine")]

    logs.load_requests(lines.where("host < 'web-05'"), target)
    assert 0 < sum(stored()) < lines.distinct().count()
    loaded = logs.load_requests(lines, target).count()
    first = stored()
    assert first[0] == loaded and sum(first) == lines.distinct().count()
    logs.load_requests(lines, target)
    assert stored() == first


def test_loaded_requests_keep_users_and_missing_sizes(spark, tmp_path):
    line = '10.0.0.1 - {user} [31/Dec/2025:23:30:00 {zone}] "GET /a?x=1?y HTTP/1.1" 200 {size}'
    rows = [("h", None, line.format(user="ana", zone="-0130", size="-")),
            ("h", None, line.format(user="-", zone="+0530", size="99999999999999999999")),
            ("h", None, line.format(user="-", zone="0530", size="7") + ' "-" "agent"'), ("h", None, "")]
    lines = spark.createDataFrame(rows, "host string, received_at timestamp_ntz, value string")
    got = logs.load_requests(lines, str(tmp_path / "log")).select(
        "user_name", "path", "query", "size", "requested_at"
    ).collect()
    assert {(r[0], r[3], str(r[4])) for r in got} == {
        ("ana", None, "2026-01-01 01:00:00"), (None, None, "2025-12-31 18:00:00"), (None, 7, "None")
    }
    assert {(r[1], r[2]) for r in got} == {("/a", "x=1?y")}


def test_a_load_without_requests_is_empty(spark, tmp_path):
    lines = spark.createDataFrame([], "host string, received_at timestamp_ntz, value string")
    assert logs.load_requests(lines, str(tmp_path / "log")).count() == 0
