"""Access-log parsing and reports on small log tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fourfold.operators import logs as ops
from fourfold.plans import logs as plans

# requests of three invented clients of a shop, made up for the test
SHOP_LINES = [
    '10.8.0.5 - - [03/Feb/2031:06:10:00 +0100] "GET /menu HTTP/2.0" 200 700',
    '10.8.0.5 - - [03/Feb/2031:06:40:00 +0100] "GET /menu HTTP/2.0" 304 0',
    '10.8.0.9 - - [03/Feb/2031:06:41:07 +0100] "PUT /basket/7 HTTP/2.0" 500 90',
    '10.8.0.5 - - [03/Feb/2031:11:00:00 +0100] "GET /offers HTTP/2.0" 404 12',
    '10.8.0.7 - - [03/Feb/2031:11:05:00 +0100] "GET /menu HTTP/2.0" 200 700',
    '10.8.0.9 - - [04/Feb/2031:11:59:59 +0100] "GET /basket/7 HTTP/2.0" 201 33',
    '10.8.0.9 - - [04/Feb/2031:22:00:01 +0100] "DELETE /basket/7 HTTP/2.0" 200 0',
]


@pytest.fixture(scope="module")
def shop(spark):
    return ops.parse_strict(spark.createDataFrame([(s,) for s in SHOP_LINES], "value string"))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_reports_of_the_shop_log(shop):
    top = ops.top_urls(shop, 5).orderBy("rank")
    assert rows(top, "url", "access_count") == [("/basket/7", 3), ("/menu", 3), ("/offers", 1)]
    assert sorted(rows(ops.status_distribution(shop), "status", "description", "count")) == [
        (200, "OK", 3), (201, "Created", 1), (304, "Unknown", 1), (404, "Not Found", 1), (500, "Internal Server Error", 1)
    ]
    assert rows(ops.top_ips(shop, 2).orderBy("rank"), "ip", "count") == [("10.8.0.5", 3), ("10.8.0.9", 3)]
    assert rows(ops.hourly_traffic(shop), "hour", "count") == [(6, 3), (11, 3), (22, 1)]
    assert rows(ops.hourly_unique_ips(shop), "hour", "unique_ips") == [(6, 2), (11, 3), (22, 1)]
    assert dict(rows(ops.bandwidth_by_url(shop), "url", "total_bytes")) == {"/menu": 1400, "/basket/7": 123, "/offers": 12}
    assert dict(rows(ops.hourly_error_rate(shop), "hour", "error_rate")) == {6: 1 / 3, 11: 1 / 3, 22: 0.0}
    assert dict(rows(ops.method_distribution(shop), "method", "count")) == {"GET": 5, "PUT": 1, "DELETE": 1}
    assert rows(ops.unique_ips(shop), "total_accesses", "unique_ips") == [(7, 3)]


def test_log_time_is_parsed_once(shop):
    # the time field is cut out and parsed below the aggregation only
    for report in (ops.hourly_traffic, ops.hourly_unique_ips, ops.hourly_error_rate, ops.top_urls_per_hour, ops.daily_traffic, ops.peak_minutes, ops.ip_sessions):
        plan = report(shop)._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "timestamp" in line.lower()], report.__name__


def test_written_hour_ignores_offset_and_session_zone(spark):
    line = '1.2.3.4 - - [02/Mar/2024:23:30:00 -0300] "GET / HTTP/1.1" 200 5'
    dst_gap = '1.2.3.4 - - [10/Mar/2024:02:30:00 +0000] "GET / HTTP/1.1" 200 5'
    df = spark.createDataFrame([(line,), (dst_gap,)], "value string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert sorted(rows(ops.parse_strict(df), "hour")) == [(2,), (23,)]
            sessions = rows(ops.ip_sessions(ops.parse_strict(df)), "session_start")
            assert sorted(sessions) == [(dt.datetime(2024, 3, 2, 23, 30),), (dt.datetime(2024, 3, 10, 2, 30),)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dirty_lines(spark):
    # dirty lines made up for the test, including junk and malformed entries
    lines = [
        '1.1.1.1 - - [31/Feb/2025:10:00:00 +0000] "GET /a HTTP/1.1" 200 10',  # date that does not exist
        '1.1.1.1 - - [01/Oct/2025:10:00:00 +0000] "GET /b HTTP/1.1" 200 -',  # '-' size
        '1.1.1.1 - u4711 [01/Oct/2025:10:00:00 +0000] "GET /c HTTP/1.1" 200 10',  # user name
        '1.1.1.1 - - [01/Oct/2025:10:00:00 +0000] "GET /d HTTP/1.1" 302 3000000000 "http://r" "agent x"',
        '1.1.1.1 - - [01/Oct/2025:11:00:00] "get /e HTTP/1.1" 200 1',  # no offset, lower-case method
        "",
        "   ",
        '{"json": true}',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    strict = ops.parse_strict(df)
    assert sorted(rows(strict, "url", "status", "size", "hour")) == [
        ("/a", 200, 10, None), ("/d", 302, 3000000000, 10), ("/e", 200, 1, None)
    ]
    assert rows(ops.status_distribution(strict).where("status = 302"), "description") == [("Unknown",)]
    assert rows(ops.hourly_error_rate(strict), "hour", "errors", "total") == [(10, 0, 1)]
    assert ops.quarantine_strict(df).count() == 5
    lenient = {r["url"]: r for r in ops.parse_lenient(df).collect()}
    assert lenient["/b"]["size"] is None and lenient["/c"]["status"] == 200
    assert lenient["/e"]["hour"] == 11 and lenient["/a"]["hour"] is None
    assert ops.parse_lenient(df).count() == len(lines)


def test_sessions_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2025, 10, 1)
    events = []
    for ip in ("a", "b", "c"):
        t = base
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 300]))
            events.append((ip, t))
    rnd.shuffle(events)
    line = '{ip} - - [{t:%d/%b/%Y:%H:%M:%S} +0100] "GET /x HTTP/1.1" 200 1'
    df = spark.createDataFrame([(line.format(ip=ip, t=t),) for ip, t in events], "value string")
    got = sorted(rows(ops.ip_sessions(ops.parse_strict(df)), "ip", "session_start", "session_end", "requests"))
    want = []
    for ip in ("a", "b", "c"):
        ts = sorted(t for i, t in events if i == ip)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=30):
                want.append((ip, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((ip, start, prev, n))
    assert got == sorted(want)


def test_strict_report_sections(spark):
    df = spark.createDataFrame([(s,) for s in SHOP_LINES], "value string")
    report = plans.strict_report(df)
    by = {}
    for r in report.collect():
        by.setdefault(r["report"], []).append((r["rank"], r["item"], r["count"]))
    assert sorted(by["top_urls"])[0] == (1, "/basket/7", 3) and len(by["top_urls"]) == 3
    assert sorted(by["hourly"]) == [(1, "06:00", 3), (2, "11:00", 3), (3, "22:00", 1)]
    assert sorted(by["status"])[0] == (1, "200", 3)


def test_approx_queries_within_bounds(spark, sf0001):
    exact = {r["hour"]: r["unique_ips"] for r in plans.hourly_unique_ips(spark, sf0001).collect()}
    for r in plans.approx_hourly_unique_ips(spark, sf0001).collect():
        n = exact[r["hour"]]
        assert abs(r["unique_ips_est"] - n) <= max(0.05 * n, 2)
    parsed = plans._strict(spark, sf0001)
    counts = {r["url"]: r["count"] for r in parsed.groupBy("url").count().collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r["url"]: r["count_est"] for r in plans.approx_top_urls(spark, sf0001).collect()}
    assert len(got) == 10
    for url, est in got.items():
        assert abs(est - counts[url]) <= 0.001 * total
        assert counts[url] >= tenth - 0.002 * total
    for url, c in counts.items():
        if c > tenth + 0.002 * total:
            assert url in got
    sizes = {}
    for r in parsed.select("status", "size").collect():
        sizes.setdefault(r["status"], []).append(r["size"])
    for r in plans.approx_size_quantiles(spark, sf0001).collect():
        vals = sorted(v for v in sizes[r["status"]] if v is not None)
        assert r["requests"] == len(sizes[r["status"]])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (col, v)
            assert min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_lines_without_offset(spark):
    three = [
        '10.0.0.1 - - [15/Jan/2025:10:00:00] "GET /home HTTP/1.1" 200 512',
        '10.0.0.2 - - [15/Jan/2025:11:00:00] "GET /missing HTTP/1.1" 404 128',
        '10.0.0.3 - - [15/Jan/2025:12:00:00] "POST /api HTTP/1.1" 500 64',
    ]
    df = spark.createDataFrame([(s,) for s in three * 20], "value string")
    lenient = ops.parse_lenient(df)
    assert sorted(rows(lenient.groupBy("url", "status", "hour").count(), "url", "status", "hour", "count")) == [
        ("/api", 500, 12, 20), ("/home", 200, 10, 20), ("/missing", 404, 11, 20)
    ]
    assert rows(ops.hourly_unique_ips(lenient), "hour", "total_accesses", "unique_ips") == [
        (10, 20, 1), (11, 20, 1), (12, 20, 1)
    ]
    strict = ops.parse_strict(df)
    assert strict.count() == 60
    assert ops.hourly_traffic(strict).count() == 0


def test_string_cut_fields_equal_regex_groups(spark):
    import random

    from pyspark.sql import functions as F

    from fourfold.functions import logparse as lp

    rnd = random.Random(11)
    nonspace = 'ab[]"/?=-.:%é'

    def run(k=None):
        return "".join(rnd.choice(nonspace) for _ in range(k or rnd.randint(1, 6)))

    # random lines made up for the test: quotes, brackets and spaces in awkward places
    lines = []
    for _ in range(400):
        ts = "".join(rnd.choice("01/Oct:+ [x") for _ in range(rnd.randint(0, 12))).replace("]", "")
        tail = rnd.choice(["", " ", ' "ref" "ua x"', "abc", " 12 34"])
        lines.append(f'{run()} - - [{ts}] "{run()} {run()} {run()}" {rnd.randint(0, 999)} {rnd.randint(0, 10**6)}{tail}')
    df = spark.createDataFrame([(s,) for s in lines], "value string").where(lp.strict_match("value"))
    parts = lp.strict_parts("value")
    names = ["ip", "ts_raw", "method", "url", "protocol", "status", "size"]
    cols = []
    for i, name in enumerate(names, start=1):
        cols += [parts[name].alias("cut_" + name), F.regexp_extract("value", lp.STRICT_PATTERN, i).alias("re_" + name)]
    rows = df.select(*cols).collect()
    assert len(rows) > 100
    for r in rows:
        for name in names:
            assert r["cut_" + name] == r["re_" + name], (name, r)


def test_lenient_request_comes_from_the_first_quote(spark):
    """A damaged request is not replaced by a later quoted field."""
    lines = [
        '1.1.1.1 - - [01/Oct/2025:10:00:00 +0000] "GET  /x HTTP/1.1" 200 5 "http://ref" "Agent/1 (x)"',
        '1.1.1.1 - - [01/Oct/2025:10:00:00 +0000] " GET /x HTTP/1.1" 200 5 "http://ref" "Agent/1 (x)"',
        '1.1.1.1 - - [01/Oct/2025:10:00:00 +0000] "GET /x HTTP/1.1" 200 5 "http://ref" "Agent/1 (x)"',
    ]
    table = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "host int, value string")
    got = {r["host"]: (r["method"], r["url"]) for r in ops.parse_lenient(table).collect()}
    assert got == {0: ("GET", ""), 1: ("", ""), 2: ("GET", "/x")}


def test_a_line_break_after_the_time_gives_no_hour(spark):
    line = '1.1.1.1 - - [01/Oct/2025:10:00:00 +0000\n] "GET /x HTTP/1.1" 200 5'
    parsed = ops.parse_strict(spark.createDataFrame([(line,)], "value string"))
    assert [r["hour"] for r in parsed.collect()] == [None]


def test_visitors_of_any_period_from_stored_days(spark, sf0001, tmp_path):
    """Estimates stay near exact counts, and days added later need no old lines."""
    import collections

    from fourfold.sources.tables import read_table

    lines = read_table(spark, sf0001, "access_lines")
    by_day = collections.defaultdict(collections.Counter)
    for r in ops.with_written_time(ops.parse_strict(lines)).where("t is not null").select("ip", "t").collect():
        by_day[r["t"].date()][r["ip"]] += 1
    store = str(tmp_path / "days")
    late = F.crc32(F.col("value").cast("binary")) % 3 == 0
    plans.add_visitor_days(lines.where(~late), store)
    plans.add_visitor_days(lines.where(late), store)
    got = {(r["first_day"], r["last_day"]): r for r in ops.visitors_by_period(spark.read.parquet(store)).collect()}
    days = sorted(by_day)
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), row in got.items():
        own = [by_day[d] for d in days if first <= d <= last]
        exact = len(set().union(*own))
        assert row["requests"] == sum(c.total() for c in own)
        assert abs(row["visitors_est"] - exact) <= max(2, 0.05 * exact)
    again = {(r["first_day"], r["last_day"]): r["visitors_est"] for r in plans.visitors_in_any_period(spark, sf0001).collect()}
    assert again == {k: r["visitors_est"] for k, r in got.items()}
