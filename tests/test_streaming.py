"""Streaming counts and batch merges survive stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fourfold.operators import logs as log_ops
from fourfold.operators import sales as sales_ops
from fourfold.operators import text as text_ops
from fourfold.sources.tables import read_table
from fourfold.streaming import counts, merge


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, returning their paths."""
    staged = os.path.join(folder, "staged")
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    files = []
    for i in range(parts):
        d = os.path.join(staged, f"_part={i}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return files


def _arrive(files, source):
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(source, f"part-{len(os.listdir(source))}-{i}.parquet"))


def test_word_count_stream_restarts_without_loss_or_double_count(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "text_lines")
    files = _split_into_files(lines, str(tmp_path), 3)
    source, sink, ckpt = (str(tmp_path / n) for n in ("source", "sink", "ckpt"))
    _arrive(files[:1], source)
    counts.run_counts(spark, "word_count", source, sink, ckpt, max_files_per_trigger=1)
    _arrive(files[1:], source)
    # a second run resumes from the checkpoint: only new files are read
    got = counts.run_counts(spark, "word_count", source, sink, ckpt, max_files_per_trigger=1)
    # and a third run with nothing new changes nothing
    again = counts.run_counts(spark, "word_count", source, sink, ckpt)
    want = text_ops.word_count(lines, "alnum", ordered=False)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_url_windows_stream_counts_late_lines(spark, tmp_path):
    line = '1.1.1.1 - - [01/Oct/2025:{hm}:00 +0200] "GET {url} HTTP/1.1" 200 1'
    first = [(line.format(hm=hm, url=u),) for hm, u in (("10:01", "/a"), ("10:09", "/a"), ("13:00", "/b"))]
    late = [(line.format(hm="10:05", url="/a"),), (line.format(hm="10:10", url="/a"),)]
    source, sink, ckpt = (str(tmp_path / n) for n in ("source", "sink", "ckpt"))
    spark.createDataFrame(first, "value string").withColumn("host", F.lit("h")).withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz")).write.mode("append").parquet(source)
    counts.run_counts(spark, "url_windows", source, sink, ckpt)
    spark.createDataFrame(late, "value string").withColumn("host", F.lit("h")).withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz")).write.mode("append").parquet(source)
    got = counts.run_counts(spark, "url_windows", source, sink, ckpt)
    rows = sorted((str(r["window_start"]), str(r["window_end"]), r["url"], r["count"]) for r in got.collect())
    assert rows == [
        ("2025-10-01 10:00:00", "2025-10-01 10:10:00", "/a", 3),
        ("2025-10-01 10:10:00", "2025-10-01 10:20:00", "/a", 1),
        ("2025-10-01 13:00:00", "2025-10-01 13:10:00", "/b", 1),
    ]


def test_hourly_stream_equals_batch(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "access_lines")
    files = _split_into_files(lines, str(tmp_path), 2)
    source, sink, ckpt = (str(tmp_path / n) for n in ("source", "sink", "ckpt"))
    _arrive(files, source)
    got = counts.run_counts(spark, "hourly", source, sink, ckpt, max_files_per_trigger=1)
    want = log_ops.hourly_traffic(log_ops.parse_strict(lines))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_merge_is_additive_and_idempotent(spark, sf0001, tmp_path):
    sales = read_table(spark, sf0001, "shop_sales")
    target = str(tmp_path / "target")
    halves = [sales.where(F.month("sold_at") <= 6), sales.where((F.month("sold_at") > 6) | F.col("sold_at").isNull())]
    assert merge.merge_batch(halves[0], target, "first") is True
    assert merge.merge_batch(halves[1], target, "second") is True
    assert merge.merge_batch(halves[1], target, "second") is False  # already merged: no change
    got = merge.read_target(spark, target)
    want = sales_ops.daily_category_revenue(sales).select(
        "day", "category", F.col("revenue").cast("double"), "lines")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_replayed_batch_counts_once_and_totals_are_summed_up(spark, tmp_path):
    from fourfold.streaming.totals import BatchTotals

    table = BatchTotals(str(tmp_path / "t"), ["k"], summed_every=3)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 4):
        table.write_batch(spark.createDataFrame([("a", 10**batch_id), ("b", 1)], "k string, n bigint"), batch_id)
    assert sorted(map(tuple, table.read(spark, "k string, n bigint").collect())) == [("a", 11111), ("b", 5)]
    assert BatchTotals(str(tmp_path / "none"), ["k"]).read(spark, "k string, n bigint").count() == 0


def _log_table(spark, folder, lines):
    rows = spark.createDataFrame([("h", None, s) for s in lines], "host string, received_at timestamp_ntz, value string")
    rows.write.mode("append").parquet(os.path.join(folder, "access_lines.parquet"))


def test_registered_stream_reads_a_folder_table_and_resumes(spark, tmp_path):
    from fourfold.plans import streams

    # a line from the far future must not shut out those that come weeks late
    line = '10.0.0.1 - - [{}:10:05:00 +0000] "GET /x HTTP/1.1" 200 1'
    tables, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _log_table(spark, tables, [line.format("01/Oct/2025"), line.format("01/Jan/2099")])
    assert streams.log_stream_url_windows(spark, tables, state).count() == 2
    _log_table(spark, tables, [line.format("01/Oct/2025"), line.format("02/Sep/2025")])
    got = {str(r["window_start"])[:10]: r["count"] for r in streams.log_stream_url_windows(spark, tables, state).collect()}
    assert got == {"2025-10-01": 2, "2099-01-01": 1, "2025-09-02": 1}


def test_two_sources_merge_into_one_target(spark, sf0001, tmp_path):
    sales = read_table(spark, sf0001, "shop_sales")
    files = _split_into_files(sales, str(tmp_path), 2)
    target = str(tmp_path / "target")
    for k, file in enumerate(files):
        _arrive([file], str(tmp_path / f"source{k}"))
        got = merge.merge_stream(spark, str(tmp_path / f"source{k}"), target, str(tmp_path / f"ckpt{k}"))
    assert got.agg(F.sum("lines")).first()[0] == sales.where("sold_at is not null and category is not null").count()


def test_merge_stream_resumes_after_a_stop(spark, sf0001, tmp_path):
    sales = read_table(spark, sf0001, "shop_sales")
    files = _split_into_files(sales, str(tmp_path), 3)
    source, target, ckpt = (str(tmp_path / n) for n in ("source", "target", "ckpt"))
    _arrive(files[:2], source)
    merge.merge_stream(spark, source, target, ckpt, max_files_per_trigger=1)
    _arrive(files[2:], source)
    got = merge.merge_stream(spark, source, target, ckpt, max_files_per_trigger=1)
    want = sales_ops.daily_category_revenue(sales).select(
        "day", "category", F.col("revenue").cast("double"), "lines")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_only_missing_sums_count_as_none(spark, tmp_path):
    from fourfold.sources.tables import read_if_written

    (tmp_path / "empty").mkdir()
    assert read_if_written(spark, str(tmp_path / "none")) is None
    assert read_if_written(spark, str(tmp_path / "empty")) is None
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(damaged)).count()


def test_visits_close_join_and_survive_restarts(spark, tmp_path):
    """Late lines join closed visits, reports follow each batch, and a restart reads only new files."""
    from fourfold.streaming import visits

    source, sink, checkpoint = (str(tmp_path / d) for d in ("in", "sink", "checkpoint"))

    def arrive(*requests: tuple[str, str]) -> dict:
        lines = [f'{ip} - - [01/Oct/2025:{t}:00 +0000] "GET / HTTP/1.1" 200 5' for ip, t in requests]
        table = spark.createDataFrame([("h", None, line) for line in lines], "host string, received_at timestamp_ntz, value string")
        table.coalesce(1).write.mode("append").parquet(source)
        every = visits.run_visits(spark, source, sink, checkpoint).collect()
        reported = visits.read_reports(spark, sink).collect()
        assert sorted(map(tuple, every)) == sorted(map(tuple, reported))
        return {(r["ip"], f"{r['visit_start']:%H:%M}"): (f"{r['visit_end']:%H:%M}", r["requests"], r["closed"]) for r in every}

    assert arrive(("a", "10:00"), ("b", "10:10")) == {("a", "10:00"): ("10:00", 1, False), ("b", "10:10"): ("10:10", 1, False)}
    assert arrive(("a", "10:50")) == {("a", "10:00"): ("10:00", 1, True), ("a", "10:50"): ("10:50", 1, False), ("b", "10:10"): ("10:10", 1, True)}
    assert arrive(("a", "10:25"), ("a", "10:25")) == {("a", "10:00"): ("10:50", 4, False), ("b", "10:10"): ("10:10", 1, True)}
    assert arrive(("c", "10:40"), ("c", "12:00"))[("a", "10:00")] == ("10:50", 4, True)
