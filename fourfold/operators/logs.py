"""Access-log analyses.

``parse_strict`` and ``parse_lenient`` turn a table of raw lines (``value``,
plus optional ``host`` and ``received_at``) into typed records; every other
function takes parsed records. All aggregations are hash aggregates with a
map-side combine, so a client or URL that holds a large share of the traffic
costs one partial row per task, not a hot reducer.

Rows whose hour or time is unusable are dropped after aggregating, as the
null group (``drop_null_group``): a plain filter on a parsed field would be
pushed down to the scan and parse every line twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions import logparse as lp
from fourfold.functions.timecols import from_wall_micros, truncate_to_minute, wall_micros
from fourfold.operators.keyed import drop_null_group, top_k, top_k_per_group

# Short descriptions of the common HTTP statuses; any other status is
# described as UNKNOWN_STATUS.
STATUS_DESCRIPTIONS = {
    200: "OK",
    201: "Created",
    404: "Not Found",
    500: "Internal Server Error",
}
UNKNOWN_STATUS = "Unknown"

SESSION_GAP_MINUTES = 30
HOUR_US = 3_600_000_000


def _passthrough(lines: DataFrame) -> list[str]:
    return [c for c in ("host", "received_at") if c in lines.columns]


def parse_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed records of the lines that match the strict pattern.

    Columns: host and received_at when present, then ip, ts_raw, method, url,
    protocol, status (int), size (bigint, null if out of range) and hour (the
    written hour, null unless the time field is a real date-time with an
    offset). Repeated lines are kept.
    """
    return lines.where(lp.strict_match(F.col(value))).select(*_passthrough(lines), *lp.strict_fields(F.col(value)))


def quarantine_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines the strict pattern rejects, unchanged."""
    return lines.where(~F.coalesce(lp.strict_match(F.col(value)), F.lit(False)))


def parse_requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed requests, those of logged-in users and without a size included.

    Columns: host and received_at when present, ``line_id`` (SHA-256 of the
    line), then those of ``logparse.request_fields``.
    """
    matching = lines.where(F.col(value).rlike(lp.REQUEST_PATTERN))
    return matching.select(*_passthrough(lines), F.sha2(value, 256).alias("line_id"), *lp.request_fields(F.col(value)))


def quarantine_requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that ``parse_requests`` leaves out, unchanged, with their ``line_id``."""
    rejected = ~F.coalesce(F.col(value).rlike(lp.REQUEST_PATTERN), F.lit(False))
    return lines.where(rejected).withColumn("line_id", F.sha2(value, 256))


def parse_lenient(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed fields of every line by six independent extractions.

    A missing text field is ``''`` and a missing or out-of-range number is
    null; hour is the written hour when the time field starts with a real
    date-time (any offset or none).
    """
    return lines.select(*_passthrough(lines), *lp.lenient_fields(F.col(value)))


def with_written_time(parsed: DataFrame) -> DataFrame:
    """Add ``t``: the written local date-time of a strict record, or null."""
    return parsed.withColumn("t", lp.written_time(F.col("ts_raw")))


def _count() -> Column:
    return F.count(F.lit(1))


def top_urls(parsed: DataFrame, k: int = 10, exclude_empty: bool = False) -> DataFrame:
    """``(url, access_count, rank)``: the ``k`` most requested URLs."""
    df = parsed.where(F.col("url") != "") if exclude_empty else parsed
    counts = df.groupBy("url").agg(_count().alias("access_count"))
    return top_k(counts, k, [F.desc("access_count"), F.asc("url")])


def status_description(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    pairs = []
    for code, text in STATUS_DESCRIPTIONS.items():
        pairs += [F.lit(code), F.lit(text)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), s), F.lit(UNKNOWN_STATUS))


def status_distribution(parsed: DataFrame) -> DataFrame:
    """``(status, description, count)``, count descending then status."""
    return (
        parsed.groupBy("status")
        .agg(_count().alias("count"))
        .select("status", status_description("status").alias("description"), "count")
        .orderBy(F.desc("count"), F.asc("status"))
    )


def top_ips(parsed: DataFrame, k: int = 5) -> DataFrame:
    """``(ip, count, rank)``: the ``k`` clients with the most requests."""
    counts = parsed.groupBy("ip").agg(_count().alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc("ip")])


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """``(hour, count)`` for hours of day with traffic, hour ascending."""
    counts = parsed.groupBy("hour").agg(F.count("hour").alias("count"))
    return drop_null_group(counts, "count").orderBy("hour")


def hourly_unique_ips(parsed: DataFrame) -> DataFrame:
    """``(hour, total_accesses, unique_ips)`` with an exact distinct count.

    Counted per (hour, ip) first, so the distinct count is a plain count of
    pre-aggregated rows: one shuffle of at most one row per client and hour
    per task.
    """
    per_ip = drop_null_group(parsed.groupBy("hour", "ip").agg(F.count("hour").alias("n")), "n")
    return (
        per_ip.groupBy("hour")
        .agg(F.sum("n").cast("bigint").alias("total_accesses"), _count().alias("unique_ips"))
        .orderBy("hour")
    )


def approx_hourly_unique_ips(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(hour, total_accesses, unique_ips_est)`` with a HyperLogLog++ estimate.

    Memory per hour is one fixed-size sketch, however many clients exist.
    """
    est = parsed.groupBy("hour").agg(
        F.count("hour").alias("total_accesses"), F.approx_count_distinct("ip", rsd).alias("unique_ips_est")
    )
    return drop_null_group(est, "total_accesses").orderBy("hour")


def bandwidth_by_url(parsed: DataFrame) -> DataFrame:
    """``(url, total_bytes, requests)``, total_bytes descending then url."""
    return (
        parsed.groupBy("url")
        .agg(F.sum("size").cast("bigint").alias("total_bytes"), _count().alias("requests"))
        .orderBy(F.desc_nulls_last("total_bytes"), F.asc("url"))
    )


def hourly_error_rate(parsed: DataFrame) -> DataFrame:
    """``(hour, errors, total, error_rate)``; an error is a 4xx or 5xx status."""
    counts = parsed.groupBy("hour").agg(F.count_if(lp.is_error("status")).alias("errors"), F.count("hour").alias("total"))
    return (
        drop_null_group(counts, "total")
        .withColumn("error_rate", F.col("errors") / F.col("total"))
        .orderBy("hour")
    )


def method_distribution(parsed: DataFrame) -> DataFrame:
    """``(method, count)``; case is kept, so ``get`` and ``GET`` differ."""
    return parsed.groupBy("method").agg(_count().alias("count")).orderBy(F.desc("count"), F.asc("method"))


def unique_ips(parsed: DataFrame) -> DataFrame:
    """One row: ``total_accesses`` and exact ``unique_ips`` (zeros when empty)."""
    per_ip = parsed.groupBy("ip").agg(_count().alias("n"))
    return per_ip.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_accesses"),
        _count().alias("unique_ips"),
    )


def daily_traffic(parsed: DataFrame) -> DataFrame:
    """Per written calendar day: requests, distinct clients, bytes, errors."""
    timed = with_written_time(parsed).withColumn("day", F.to_date("t"))
    per_ip = drop_null_group(
        timed.groupBy("day", "ip").agg(
            F.count("day").alias("n"),
            F.sum("size").alias("bytes"),
            F.count_if(lp.is_error("status")).alias("err"),
        ),
        "n",
    )
    return (
        per_ip.groupBy("day")
        .agg(
            F.sum("n").cast("bigint").alias("requests"),
            _count().alias("unique_ips"),
            F.sum("bytes").cast("bigint").alias("total_bytes"),
            F.sum("err").cast("bigint").alias("errors"),
        )
        .orderBy("day")
    )


def url_status_classes(parsed: DataFrame) -> DataFrame:
    """Per URL: requests in each status class 2xx-5xx, other, and total."""
    s = F.col("status")

    def cls(lo: int) -> Column:
        return F.count_if(s.between(lo, lo + 99))

    return parsed.groupBy("url").agg(
        cls(200).alias("s2xx"),
        cls(300).alias("s3xx"),
        cls(400).alias("s4xx"),
        cls(500).alias("s5xx"),
        F.count_if(~F.coalesce(s.between(200, 599), F.lit(False))).alias("other"),
        _count().alias("total"),
    )


def top_urls_per_hour(parsed: DataFrame, k: int = 3) -> DataFrame:
    """``(hour, rank, url, count)``: the ``k`` most requested URLs per hour."""
    counts = drop_null_group(parsed.groupBy("hour", "url").agg(F.count("hour").alias("count")), "count")
    return top_k_per_group(counts, ["hour"], k, [F.desc("count"), F.asc("url")]).select(
        "hour", "rank", "url", "count"
    )


def url_error_rate(parsed: DataFrame) -> DataFrame:
    """Per URL with at least one error: errors, total and their ratio."""
    return (
        parsed.groupBy("url")
        .agg(F.count_if(lp.is_error("status")).alias("errors"), _count().alias("total"))
        .where(F.col("errors") > 0)
        .withColumn("error_rate", F.col("errors") / F.col("total"))
        .orderBy(F.desc("errors"), F.asc("url"))
    )


def status_by_method(parsed: DataFrame) -> DataFrame:
    """``(method, status, count)`` for every pair present."""
    return parsed.groupBy("method", "status").agg(_count().alias("count"))


def client_activity_span(parsed: DataFrame) -> DataFrame:
    """Per client: requests, first and last written time, active days.

    Requests with no valid time still count; they only leave the time
    columns untouched.
    """
    timed = with_written_time(parsed).withColumn("day", F.to_date("t"))
    per_day = timed.groupBy("ip", "day").agg(
        _count().alias("n"), F.min("t").alias("first"), F.max("t").alias("last")
    )
    return per_day.groupBy("ip").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("day").alias("active_days"),
    )


def peak_minutes(parsed: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, minute, count)``: the ``k`` busiest minutes of written time."""
    timed = with_written_time(parsed)
    counts = drop_null_group(
        timed.groupBy(truncate_to_minute("t").alias("minute")).agg(F.count("t").alias("count")),
        "count",
    )
    return top_k(counts, k, [F.desc("count"), F.asc("minute")]).select("rank", "minute", "count")


def request_buckets(parsed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Requests collapsed to one row per client and ``gap_minutes`` of time.

    Columns: ``ip``, ``bucket``, ``first`` and ``last`` (microseconds),
    ``n`` and ``errors``. Two requests in one bucket are never more than the
    gap apart, so a bucket never splits a visit. The hash aggregate absorbs
    any hot client on the map side.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    # the written time as an instant read in UTC: one parse per line, and
    # microsecond arithmetic on it is wall-clock arithmetic
    ev = parsed.select("ip", "status", F.unix_micros(lp.written_instant(F.col("ts_raw"))).alias("us"))
    return drop_null_group(
        ev.groupBy("ip", F.floor(F.col("us") / gap_us).alias("bucket"))
        .agg(F.min("us").alias("first"), F.max("us").alias("last"), F.count("us").alias("n"),
             F.count_if(lp.is_error("status")).alias("errors")),
        "n",
    )


def number_visits(buckets: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Add ``visit``, the number of the client's visit that a bucket belongs to.

    The ordered scan that finds the breaks sees at most ``1440 / gap_minutes``
    rows per client and day, whatever the traffic.
    """
    w = Window.partitionBy("ip").orderBy("bucket")
    prev_last = F.lag("last").over(w)
    new = F.when(prev_last.isNull() | (F.col("first") - prev_last > gap_minutes * 60 * 1_000_000), 1).otherwise(0)
    return buckets.withColumn("new", new).withColumn(
        "visit", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("new")


def ip_sessions(parsed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each client: requests split by more than ``gap_minutes``."""
    numbered = number_visits(request_buckets(parsed, gap_minutes), gap_minutes)
    return numbered.groupBy("ip", "visit").agg(
        from_wall_micros(F.min("first")).alias("session_start"),
        from_wall_micros(F.max("last")).alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"),
    ).drop("visit")


def approx_top_urls(parsed: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """``(url, count_est)``: the ``k`` most requested URLs in small memory.

    A frequent-items sketch keeps at most ``tracked`` URLs in each task and
    after merging, however many there are. A count is off by at most 3.5 /
    ``tracked`` of all requests.
    """
    top = parsed.agg(F.expr(f"approx_top_k(url, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("url", "count_est")


def approx_size_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per status: requests and approximate p50, p90, p99 of response size.

    Each value is an actual size whose rank is within ``1/accuracy`` of the
    requests of the target rank (Greenwald-Khanna summaries, merged across
    tasks).
    """
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        parsed.groupBy("status")
        .agg(_count().alias("requests"), q.alias("q"))
        .select(
            "status",
            "requests",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """Raw rows delivered more than once: (host, received_at, value, copies).

    A null received_at equals another null.
    """
    return (
        lines.groupBy("host", "received_at", "value")
        .agg(_count().alias("copies"))
        .where(F.col("copies") >= 2)
    )


def log_parse_quality(lines: DataFrame) -> DataFrame:
    """Per host: lines, strictly parsed, with a usable hour, empty, rejected."""
    v = F.col("value")
    ok = F.coalesce(lp.strict_match(v), F.lit(False))
    hour = lp.written_hour(lp.strict_field(v, "ts_raw"))
    return (
        lines.groupBy("host")
        .agg(
            _count().alias("lines"),
            F.count_if(ok).alias("strict_ok"),
            F.count_if(ok & hour.isNotNull()).alias("with_hour"),
            F.count_if(v.rlike(r"^ *\z")).alias("empty"),
        )
        .withColumn("rejected", F.col("lines") - F.col("strict_ok"))
        .select("host", "lines", "strict_ok", "with_hour", "empty", "rejected")
    )


def top_referrers_and_agents(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """``(report, rank, item, count)``: the ``k`` most frequent referrers
    ('referrers') and user agents ('user_agents') of the lines that carry both.

    An empty field or ``-`` names nothing and isn't counted. One aggregation
    counts both reports.
    """
    carried = lines.where(F.col(value).rlike(lp.REFERRED_PATTERN)).select(*lp.referrer_and_agent(value))
    items = carried.select(F.explode(F.array(
        F.struct(F.lit("referrers").alias("report"), F.col("referrer").alias("item")),
        F.struct(F.lit("user_agents").alias("report"), F.col("user_agent").alias("item")),
    )).alias("p")).select("p.*")
    counts = items.groupBy("report", "item").agg(_count().alias("count")).where(~F.col("item").isin("", "-"))
    return top_k_per_group(counts, ["report"], k, [F.desc("count"), F.asc("item")]).select(
        "report", "rank", "item", "count"
    )


def error_incidents(parsed: DataFrame, times_usual: int = 2) -> DataFrame:
    """Runs of consecutive hours with an unusually high share of errors.

    An hour is bad when its share of 4xx and 5xx answers is more than
    ``times_usual`` times the share over the whole log; an hour without
    requests ends a run. Returns ``(incident_start, incident_end, requests,
    errors, error_rate)``. Everything after the first aggregation works on
    one row per hour of the log's time span.
    """
    hour = F.floor(F.unix_micros(lp.written_instant("ts_raw")) / HOUR_US)
    hours = drop_null_group(
        parsed.select(hour.alias("h"), "status").groupBy("h").agg(
            F.count("h").alias("requests"), F.count_if(lp.is_error("status")).alias("errors")
        ),
        "requests",
    )
    return incident_runs(hours, times_usual)


def incident_runs(hours: DataFrame, times_usual: int = 2) -> DataFrame:
    """The incidents among ``hours``: rows of ``h`` (hours since 1970), ``requests`` and ``errors``."""
    exact = "decimal(18,0)"  # products of two counts may not fit 64 bits
    whole = Window.partitionBy()
    share = F.col("errors").cast(exact) * F.sum("requests").over(whole).cast(exact)
    usual = F.sum("errors").over(whole).cast(exact) * F.col("requests").cast(exact)
    bad = hours.withColumn("bad", share > usual * times_usual).where("bad")
    runs = bad.withColumn("run", F.col("h") - F.row_number().over(Window.orderBy("h")))
    return runs.groupBy("run").agg(
        from_wall_micros(F.min("h") * HOUR_US).alias("incident_start"),
        from_wall_micros((F.max("h") + 1) * HOUR_US).alias("incident_end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    ).select("incident_start", "incident_end", "requests", "errors",
             (F.col("errors") / F.col("requests")).alias("error_rate"))


def visits_during_incidents(buckets: DataFrame, times_usual: int = 2) -> DataFrame:
    """Visits with requests inside an incident, from the rows of ``request_buckets``.

    Returns ``(ip, visit_start, visit_end, incident_start, requests,
    errors)`` with the visit's own requests and errors within the incident.
    Visits and incidents are cut into hours and joined on the hour, so no
    visit is compared with an incident at another time. Buckets must lie
    within one hour, as those of 30 minutes do.
    """
    hour = F.floor(F.col("first") / HOUR_US)
    hours = buckets.groupBy(hour.alias("h")).agg(F.sum("n").alias("requests"), F.sum("errors").alias("errors"))
    first, after = (F.floor(wall_micros(c) / HOUR_US) for c in ("incident_start", "incident_end"))
    incidents = incident_runs(hours, times_usual).select("incident_start", F.explode(F.sequence(first, after - 1)).alias("h"))
    whole = Window.partitionBy("ip", "visit")
    visits = number_visits(buckets).withColumns({
        "h": hour, "visit_start": F.min("first").over(whole), "visit_end": F.max("last").over(whole)
    })
    return visits.join(incidents, "h").groupBy("ip", "visit_start", "visit_end", "incident_start").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors")
    ).withColumns({c: from_wall_micros(c) for c in ("visit_start", "visit_end")})


def daily_visitor_sketches(parsed: DataFrame, accuracy: int = 14) -> DataFrame:
    """``(day, requests, visitors)``: a mergeable sketch of each day's distinct clients.

    A sketch takes up to 2^``accuracy`` bytes and its estimates are off by
    about 1 / sqrt(2^``accuracy``), whatever the traffic.
    """
    timed = parsed.select("ip", F.to_date(lp.written_time("ts_raw")).alias("day"))
    return drop_null_group(
        timed.groupBy("day").agg(F.count("day").alias("requests"), F.hll_sketch_agg("ip", accuracy).alias("visitors")), "requests"
    )


def visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Requests and estimated distinct clients for every pair of first and last day.

    ``sketches`` may have several rows for a day, as each load adds its own.
    Every first day adds up the days from it on, one after the other, so a
    period costs one merge.
    """
    days = sketches.groupBy("day").agg(F.sum("requests").alias("requests"), F.hll_union_agg("visitors").alias("visitors"))
    start = F.lit(sketches.agg(F.min("day")).first()[0]).cast("date")
    periods = days.withColumn("first_day", F.explode(F.sequence(start, "day")))
    periods = periods.join(days.select(F.col("day").alias("first_day")), "first_day", "left_semi")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select(
        "first_day", F.col("day").alias("last_day"), F.sum("requests").over(so_far).alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far)).alias("visitors_est"),
    )


def arrival_delays(parsed: DataFrame) -> DataFrame:
    """Per host: lines and exact 50th, 95th and 99th percentile and largest
    delay between the written time and the arrival, in whole seconds (rounded up).

    Both times are read off the same clock, so a delay can be negative. Lines
    are first counted per host and delay, so a busy host costs one row per
    distinct delay and not one per line.
    """
    late = wall_micros("received_at") - F.unix_micros(lp.written_instant("ts_raw"))
    delays = parsed.select("host", late.alias("late")).select(
        "host", F.expr("(late + 999999 - pmod(late + 999999, 1000000)) div 1000000").alias("delay")
    )
    counts = drop_null_group(delays.groupBy("host", "delay").agg(F.count("delay").alias("n")), "n")
    by_host = Window.partitionBy("host")
    ranked = counts.select(
        "host", "delay", "n",
        F.sum("n").over(by_host.orderBy("delay")).alias("upto"),
        F.sum("n").over(by_host).alias("lines"),
    )

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("lines") * percent, F.col("delay"))).alias(f"p{percent}_s")

    return ranked.groupBy("host").agg(
        F.max("lines").alias("lines"), reached(50), reached(95), reached(99), F.max("delay").alias("max_s")
    )
