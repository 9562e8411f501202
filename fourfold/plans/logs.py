"""Access-log jobs over the ``access_lines`` table (host, received_at, value).

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame. ``access_log_report`` and ``access_log_spark_report``
are whole jobs that also write their reports. The ``*_SQL`` constants state
the same results in DuckDB SQL; tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fourfold.functions import logparse as lp
from fourfold.operators import graph, learn, paths
from fourfold.operators import logs as ops
from fourfold.operators.keyed import top_k
from fourfold.sources.sinks import materialize, work_dir, write_lines, write_parquet
from fourfold.sources.tables import read_if_written, read_table

# ---------------------------------------------------------------- DuckDB SQL
_NS = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_STRICT_RE = rf'^({_NS}+) - - \[([^\]]*)\] "({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]+) ([0-9]+)'
_TIME_RE = (
    r"[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

# Strictly parsed lines with the written time t and hour, in DuckDB.
STRICT_LOGS_SQL = rf"""
SELECT host, received_at, ip, ts_raw, method, url, protocol, status, size, t, hour(t)::INTEGER AS hour
FROM (
  SELECT host, received_at,
         regexp_extract(value, '{_STRICT_RE}', 1) AS ip,
         regexp_extract(value, '{_STRICT_RE}', 2) AS ts_raw,
         regexp_extract(value, '{_STRICT_RE}', 3) AS method,
         regexp_extract(value, '{_STRICT_RE}', 4) AS url,
         regexp_extract(value, '{_STRICT_RE}', 5) AS protocol,
         TRY_CAST(regexp_extract(value, '{_STRICT_RE}', 6) AS INTEGER) AS status,
         TRY_CAST(regexp_extract(value, '{_STRICT_RE}', 7) AS BIGINT) AS size,
         CASE WHEN regexp_full_match(regexp_extract(value, '{_STRICT_RE}', 2), '{_TIME_RE} [+-][0-9]{{4}}')
              THEN try_strptime(substr(regexp_extract(value, '{_STRICT_RE}', 2), 1, 20), '%d/%b/%Y:%H:%M:%S')
         END AS t
  FROM access_lines
  WHERE regexp_matches(value, '{_STRICT_RE}'))
"""

_S = f"({STRICT_LOGS_SQL})"

PARSE_LOGS_STRICT_SQL = f"""
SELECT host, received_at, ip, ts_raw, method, url, protocol, status, size, hour FROM {_S}
"""

PARSE_LOGS_LENIENT_SQL = rf"""
SELECT host, received_at, ip, ts_raw, method, url, status, size,
       hour(CASE WHEN regexp_matches(ts_raw, '^{_TIME_RE}')
                 THEN try_strptime(substr(ts_raw, 1, 20), '%d/%b/%Y:%H:%M:%S') END)::INTEGER AS hour
FROM (
  SELECT host, received_at,
         regexp_extract(value, '^({_NS}+)', 1) AS ip,
         regexp_extract(value, '\[([^\]]*)\]', 1) AS ts_raw,
         regexp_extract(value, '^[^"]*"({_NS}+)', 1) AS method,
         regexp_extract(value, '^[^"]*"{_NS}+ ({_NS}+)', 1) AS url,
         TRY_CAST(NULLIF(regexp_extract(value, '" ([0-9]{{3}})', 1), '') AS INTEGER) AS status,
         TRY_CAST(NULLIF(regexp_extract(value, '" [0-9]{{3}} ([0-9]+)', 1), '') AS BIGINT) AS size
  FROM access_lines)
"""

TOP_URLS_SQL = f"""
SELECT url, count(*)::BIGINT AS access_count,
       row_number() OVER (ORDER BY count(*) DESC, url)::INTEGER AS rank
FROM {_S} GROUP BY url QUALIFY rank <= 10
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT status,
       CASE status WHEN 200 THEN 'OK' WHEN 201 THEN 'Created' WHEN 404 THEN 'Not Found'
                   WHEN 500 THEN 'Internal Server Error' ELSE 'Unknown' END AS description,
       count(*)::BIGINT AS count
FROM {_S} GROUP BY status
"""

TOP_IPS_SQL = f"""
SELECT ip, count(*)::BIGINT AS count, row_number() OVER (ORDER BY count(*) DESC, ip)::INTEGER AS rank
FROM {_S} GROUP BY ip QUALIFY rank <= 5
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT hour, count(*)::BIGINT AS count FROM {_S} WHERE hour IS NOT NULL GROUP BY hour
"""

HOURLY_UNIQUE_IPS_SQL = f"""
SELECT hour, count(*)::BIGINT AS total_accesses, count(DISTINCT ip)::BIGINT AS unique_ips
FROM {_S} WHERE hour IS NOT NULL GROUP BY hour
"""

BANDWIDTH_BY_URL_SQL = f"""
SELECT url, sum(size)::BIGINT AS total_bytes, count(*)::BIGINT AS requests FROM {_S} GROUP BY url
"""

HOURLY_ERROR_RATE_SQL = f"""
SELECT hour, count(*) FILTER (WHERE status BETWEEN 400 AND 599)::BIGINT AS errors, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*))::DOUBLE AS error_rate
FROM {_S} WHERE hour IS NOT NULL GROUP BY hour
"""

METHOD_DISTRIBUTION_SQL = f"""
SELECT method, count(*)::BIGINT AS count FROM {_S} GROUP BY method
"""

UNIQUE_IPS_SQL = f"""
SELECT count(*)::BIGINT AS total_accesses, count(DISTINCT ip)::BIGINT AS unique_ips FROM {_S}
"""

DAILY_TRAFFIC_SQL = f"""
SELECT t::DATE AS day, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS unique_ips,
       sum(size)::BIGINT AS total_bytes, count(*) FILTER (WHERE status BETWEEN 400 AND 599)::BIGINT AS errors
FROM {_S} WHERE t IS NOT NULL GROUP BY 1
"""

URL_STATUS_CLASSES_SQL = f"""
SELECT url,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS s2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399)::BIGINT AS s3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS s4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS s5xx,
       count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 200 AND 599)::BIGINT AS other,
       count(*)::BIGINT AS total
FROM {_S} GROUP BY url
"""

TOP_URLS_PER_HOUR_SQL = f"""
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, url)::INTEGER AS rank,
       url, count(*)::BIGINT AS count
FROM {_S} WHERE hour IS NOT NULL GROUP BY hour, url QUALIFY rank <= 3
"""

URL_ERROR_RATE_SQL = f"""
SELECT url, count(*) FILTER (WHERE status BETWEEN 400 AND 599)::BIGINT AS errors, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*))::DOUBLE AS error_rate
FROM {_S} GROUP BY url HAVING errors > 0
"""

STATUS_BY_METHOD_SQL = f"""
SELECT method, status, count(*)::BIGINT AS count FROM {_S} GROUP BY method, status
"""

CLIENT_ACTIVITY_SPAN_SQL = f"""
SELECT ip, count(*)::BIGINT AS requests, min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT t::DATE)::BIGINT AS active_days
FROM {_S} GROUP BY ip
"""

PEAK_MINUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, date_trunc('minute', t))::INTEGER AS rank,
       date_trunc('minute', t) AS minute, count(*)::BIGINT AS count
FROM {_S} WHERE t IS NOT NULL GROUP BY 2 QUALIFY rank <= 10
"""

REFERRER_REPORT_SQL = rf"""
WITH c AS (SELECT regexp_extract(value, '{_STRICT_RE} "([^"]*)" "([^"]*)"', 8) AS r,
                  regexp_extract(value, '{_STRICT_RE} "([^"]*)" "([^"]*)"', 9) AS a
           FROM access_lines WHERE regexp_matches(value, '{_STRICT_RE} "[^"]*" "[^"]*"')),
i AS (SELECT 'referrers' AS report, r AS item FROM c UNION ALL SELECT 'user_agents', a FROM c)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, item)::INTEGER AS rank,
       item, count(*)::BIGINT AS count
FROM i WHERE item NOT IN ('', '-') GROUP BY report, item QUALIFY rank <= 10
"""

ERROR_INCIDENTS_SQL = f"""
WITH h AS (SELECT date_trunc('hour', t) AS h, count(*) AS n,
                  count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS e
           FROM {_S} WHERE t IS NOT NULL GROUP BY 1),
b AS (SELECT * FROM h WHERE e * (SELECT sum(n) FROM h) > 2 * n * (SELECT sum(e) FROM h)),
r AS (SELECT *, h - row_number() OVER (ORDER BY h) * INTERVAL 1 HOUR AS run FROM b)
SELECT min(h)::TIMESTAMP AS incident_start, (max(h) + INTERVAL 1 HOUR)::TIMESTAMP AS incident_end,
       sum(n)::BIGINT AS requests, sum(e)::BIGINT AS errors, sum(e) / sum(n) AS error_rate
FROM r GROUP BY run
"""

LATE_LINE_DELAY_SQL = f"""
WITH d AS (SELECT host, ceil((epoch_us(received_at) - epoch_us(t)) / 1000000)::BIGINT AS d
           FROM {_S} WHERE t IS NOT NULL AND received_at IS NOT NULL)
SELECT host, count(*)::BIGINT AS lines, quantile_disc(d, 0.5) AS p50_s, quantile_disc(d, 0.95) AS p95_s,
       quantile_disc(d, 0.99) AS p99_s, max(d) AS max_s
FROM d GROUP BY host
"""

IP_SESSIONS_SQL = f"""
WITH s AS (SELECT ip, t FROM {_S} WHERE t IS NOT NULL),
g AS (SELECT ip, t, CASE WHEN lag(t) OVER (PARTITION BY ip ORDER BY t) IS NULL
                          OR t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END AS new FROM s),
n AS (SELECT ip, t, sum(new) OVER (PARTITION BY ip ORDER BY t, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS requests
FROM n GROUP BY ip, sid
"""

VISITS_DURING_INCIDENTS_SQL = f"""
WITH s AS (SELECT ip, t, status BETWEEN 400 AND 599 AS e FROM {_S} WHERE t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM s WINDOW w AS (PARTITION BY ip ORDER BY t)),
n AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY t, new DESC ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT *, min(t) OVER (PARTITION BY ip, visit) AS visit_start, max(t) OVER (PARTITION BY ip, visit) AS visit_end FROM n)
SELECT ip, visit_start, visit_end, incident_start, count(*)::BIGINT AS requests, (count(*) FILTER (WHERE e))::BIGINT AS errors
FROM v JOIN ({ERROR_INCIDENTS_SQL}) i ON t >= incident_start AND t < incident_end
GROUP BY ALL
"""

_REQUEST_RE = (
    rf'^({_NS}+) ({_NS}+) ({_NS}+) \[([^\]]*)\] "({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]+) ([0-9]+|-)'
)

ACCESS_LOG_LOAD_SQL = rf"""
WITH r AS (
  SELECT host, received_at, regexp_extract(value, '{_REQUEST_RE}',
           ['ip', 'identity', 'user_name', 'ts', 'method', 'url', 'protocol', 'status', 'size']) AS f
  FROM (SELECT DISTINCT host, received_at, value FROM access_lines)
  WHERE regexp_matches(value, '{_REQUEST_RE}'))
SELECT host, received_at,
       CASE WHEN regexp_full_match(f.ts, '{_TIME_RE} [+-][0-9]{{4}}')
            THEN try_strptime(substr(f.ts, 1, 20), '%d/%b/%Y:%H:%M:%S')
                 - to_minutes((substr(f.ts, 22, 1) || '1')::INTEGER
                              * (substr(f.ts, 23, 2)::INTEGER * 60 + substr(f.ts, 25, 2)::INTEGER))
       END AS requested_at,
       f.ip AS ip, nullif(f.user_name, '-') AS user_name, f.method AS method,
       regexp_extract(f.url, '^[^?]*') AS path,
       CASE WHEN contains(f.url, '?') THEN substr(f.url, strpos(f.url, '?') + 1) END AS query,
       TRY_CAST(f.status AS INTEGER) AS status, TRY_CAST(f.size AS BIGINT) AS size
FROM r
"""

VISIT_PATTERNS_SQL = f"""
WITH r AS (SELECT DISTINCT ip, t, url FROM {_S} WHERE t IS NOT NULL),
p AS (
  SELECT *, lag(t) OVER w AS t0, lag(url) OVER w AS url0 FROM r WINDOW w AS (PARTITION BY ip ORDER BY t, url)),
n AS (SELECT *, t0 IS NULL OR t - t0 > INTERVAL 30 MINUTE AS starts FROM p),
v AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ip ORDER BY t, url) AS visit FROM n),
u AS (
  SELECT ip, visit, list(url ORDER BY t, url) AS urls
  FROM v WHERE starts OR url <> url0 GROUP BY ip, visit HAVING count(*) > 1),
a AS (SELECT ip, visit, urls, unnest(range(1, len(urls))) AS i FROM u),
b AS (SELECT ip, visit, urls, i, unnest(range(i + 1, len(urls) + 1)) AS j FROM a),
c AS (SELECT DISTINCT ip, visit, array_to_string(urls[i:j], ' ') AS path, (j - i + 1)::INTEGER AS length FROM b)
SELECT path, length, count(*) AS visits FROM c GROUP BY path, length
HAVING visits >= 2 AND visits * 1000 >= (SELECT count(*) FROM u)
"""

REPEATED_LOG_LINES_SQL = """
SELECT host, received_at, value, count(*)::BIGINT AS copies
FROM access_lines GROUP BY ALL HAVING count(*) >= 2
"""

LOG_PARSE_QUALITY_SQL = rf"""
WITH p AS (
  SELECT host, value, regexp_matches(value, '{_STRICT_RE}') AS ok,
         CASE WHEN regexp_full_match(regexp_extract(value, '{_STRICT_RE}', 2), '{_TIME_RE} [+-][0-9]{{4}}')
              THEN try_strptime(substr(regexp_extract(value, '{_STRICT_RE}', 2), 1, 20), '%d/%b/%Y:%H:%M:%S')
         END AS t
  FROM access_lines)
SELECT host, count(*)::BIGINT AS lines, count(*) FILTER (WHERE ok)::BIGINT AS strict_ok,
       count(*) FILTER (WHERE ok AND t IS NOT NULL)::BIGINT AS with_hour,
       count(*) FILTER (WHERE regexp_full_match(value, ' *'))::BIGINT AS empty,
       (count(*) - count(*) FILTER (WHERE ok))::BIGINT AS rejected
FROM p GROUP BY host
"""

ACCESS_LOG_REPORT_SQL = f"""
WITH s AS {_S},
u AS (SELECT 'top_urls' AS report, url AS item, count(*)::BIGINT AS count FROM s GROUP BY url),
st AS (SELECT 'status' AS report, regexp_extract(value, '{_STRICT_RE}', 6) AS item, count(*)::BIGINT AS count
       FROM access_lines WHERE regexp_matches(value, '{_STRICT_RE}') GROUP BY 2),
i AS (SELECT 'top_ips' AS report, ip AS item, count(*)::BIGINT AS count FROM s GROUP BY ip),
h AS (SELECT 'hourly' AS report, lpad(hour::VARCHAR, 2, '0') || ':00' AS item, count(*)::BIGINT AS count
      FROM s WHERE hour IS NOT NULL GROUP BY hour),
r AS (SELECT *, row_number() OVER (PARTITION BY report ORDER BY
        CASE WHEN report = 'hourly' THEN 0 ELSE -count END, item)::INTEGER AS rank
      FROM (SELECT * FROM u UNION ALL SELECT * FROM st UNION ALL SELECT * FROM i UNION ALL SELECT * FROM h))
SELECT report, item, count, rank FROM r
WHERE report IN ('status', 'hourly') OR rank <= 5
"""

ACCESS_LOG_SPARK_REPORT_SQL = f"""
WITH l AS ({PARSE_LOGS_LENIENT_SQL}),
u AS (SELECT 'top_urls' AS report, url AS item, count(*)::BIGINT AS count, NULL::INTEGER AS hour
      FROM l WHERE url <> '' GROUP BY url),
st AS (SELECT 'status' AS report, status::VARCHAR AS item, count(*)::BIGINT AS count, NULL::INTEGER AS hour
       FROM l GROUP BY status),
h AS (SELECT 'hourly' AS report, hour::VARCHAR AS item, count(*)::BIGINT AS count, hour
      FROM l WHERE hour IS NOT NULL GROUP BY hour),
hu AS (SELECT 'hourly_unique_ips' AS report, hour::VARCHAR AS item, count(DISTINCT ip)::BIGINT AS count, hour
       FROM l WHERE hour IS NOT NULL GROUP BY hour),
r AS (SELECT *, row_number() OVER (PARTITION BY report ORDER BY
        CASE WHEN hour IS NULL THEN -count ELSE hour END, item NULLS LAST)::INTEGER AS rank
      FROM (SELECT * FROM u UNION ALL SELECT * FROM st UNION ALL SELECT * FROM h UNION ALL SELECT * FROM hu))
SELECT report, item, count, rank FROM r WHERE report <> 'top_urls' OR rank <= 10
"""

# ------------------------------------------------------------------ helpers
def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def _strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_strict(_lines(spark, tables_dir))


# ------------------------------------------------------------------ queries
def parse_logs_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed lines, written as a table; rejects go to a quarantine table.

    Returns the parsed records read back from the written table.
    """
    out = work_dir(spark, "parse_logs_strict")
    lines = _lines(spark, tables_dir)
    write_parquet(ops.quarantine_strict(lines), os.path.join(out, "quarantine"))
    return materialize(ops.parse_strict(lines), os.path.join(out, "parsed"))


def parse_logs_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its independently extracted fields."""
    return ops.parse_lenient(_lines(spark, tables_dir))


def top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most requested URLs among strictly parsed lines."""
    return ops.top_urls(_strict(spark, tables_dir), 10).select("url", "access_count", "rank")


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP status with a short description, count descending."""
    return ops.status_distribution(_strict(spark, tables_dir))


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 clients with the most strictly parsed requests, ranked from 1."""
    return ops.top_ips(_strict(spark, tables_dir), 5).select("ip", "count", "rank")


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per written hour of day (0-23), pooled over all dates."""
    return ops.hourly_traffic(_strict(spark, tables_dir))


def hourly_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written hour: requests and exact number of distinct clients."""
    return ops.hourly_unique_ips(_strict(spark, tables_dir))


def approx_hourly_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written hour: requests and a HyperLogLog++ estimate of distinct clients."""
    return ops.approx_hourly_unique_ips(_strict(spark, tables_dir))


def bandwidth_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: total response bytes (64-bit) and requests."""
    return ops.bandwidth_by_url(_strict(spark, tables_dir))


def hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written hour: 4xx/5xx requests, all requests and their ratio."""
    return ops.hourly_error_rate(_strict(spark, tables_dir))


def method_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP method as written (case kept)."""
    return ops.method_distribution(_strict(spark, tables_dir))


def unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all strictly parsed requests and exact distinct clients."""
    return ops.unique_ips(_strict(spark, tables_dir))


def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written calendar day: requests, distinct clients, bytes and errors."""
    return ops.daily_traffic(_strict(spark, tables_dir))


def url_status_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: requests in the 2xx, 3xx, 4xx, 5xx and other status classes, and in total."""
    return ops.url_status_classes(_strict(spark, tables_dir))


def top_urls_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 most requested URLs of each written hour."""
    return ops.top_urls_per_hour(_strict(spark, tables_dir), 3)


def url_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL with errors: error requests, all requests and their ratio."""
    return ops.url_error_rate(_strict(spark, tables_dir))


def status_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (method, status) pair."""
    return ops.status_by_method(_strict(spark, tables_dir))


def client_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, first and last written time, and active days."""
    return ops.client_activity_span(_strict(spark, tables_dir))


def peak_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 busiest minutes of written time, ranked from 1."""
    return ops.peak_minutes(_strict(spark, tables_dir), 10)


def ip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each client: requests split by more than 30 minutes of inactivity."""
    return ops.ip_sessions(_strict(spark, tables_dir))


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most requested URLs with counts estimated in bounded memory."""
    return ops.approx_top_urls(_strict(spark, tables_dir), 10)


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: requests and approximate median, 90th and 99th percentile size."""
    return ops.approx_size_quantiles(_strict(spark, tables_dir))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows delivered more than once, with their number of copies."""
    return ops.repeated_log_lines(read_table(spark, tables_dir, "access_lines"))


def log_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: lines, strictly parsed lines, lines with a usable hour, empty lines, rejects."""
    return ops.log_parse_quality(_lines(spark, tables_dir))


# ---------------------------------------------------------------- whole jobs
def strict_report_counts(lines: DataFrame) -> DataFrame:
    """``(report, item, count)`` for the four sections of the strict report.

    Each line is parsed once: it is turned into up to four (report, item)
    pairs and a single aggregation counts them all. 'status' items are the
    status digits as written; 'hourly' items are 'HH:00'.
    """
    v = F.col("value")
    parts = lp.strict_parts(v)
    ok = lines.where(lp.strict_match(v)).select(
        parts["url"].alias("url"),
        parts["status"].alias("status"),
        parts["ip"].alias("ip"),
        lp.written_hour(parts["ts_raw"]).alias("hour"),
    )
    pairs = ok.select(
        F.explode(
            F.array(
                F.struct(F.lit("top_urls").alias("report"), F.col("url").alias("item")),
                F.struct(F.lit("status").alias("report"), F.col("status").alias("item")),
                F.struct(F.lit("top_ips").alias("report"), F.col("ip").alias("item")),
                F.struct(
                    F.lit("hourly").alias("report"),
                    F.when(F.col("hour").isNotNull(), F.format_string("%02d:00", F.col("hour"))).alias("item"),
                ),
            )
        ).alias("p")
    ).select("p.report", "p.item")
    counts = pairs.groupBy("report", "item").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("item").isNotNull())


def rank_report(counts: DataFrame, k_urls: int = 5, k_ips: int = 5) -> DataFrame:
    """Rank the sections of ``strict_report_counts``: the top ``k`` URLs and
    clients, every status (count descending), every hour (ascending)."""
    by_count = [F.desc("count"), F.asc("item")]

    def section(name: str, k: int | None, order) -> DataFrame:
        part = counts.where(F.col("report") == name)
        if k is not None:
            return top_k(part, k, order)
        # status and hour sections are small: one row per distinct value
        return part.withColumn("rank", F.row_number().over(Window.partitionBy("report").orderBy(*order)))

    return (
        section("top_urls", k_urls, by_count)
        .unionByName(section("status", None, by_count))
        .unionByName(section("top_ips", k_ips, by_count))
        .unionByName(section("hourly", None, [F.asc("item")]))
        .select("report", "item", "count", F.col("rank").cast("int").alias("rank"))
    )


def strict_report(lines: DataFrame, k_urls: int = 5, k_ips: int = 5) -> DataFrame:
    """The four sections of the strict log report as (report, item, count, rank)."""
    return rank_report(strict_report_counts(lines), k_urls, k_ips)


def report_text(report: DataFrame) -> DataFrame:
    """The report as text lines: a heading per section, then 'item: count'."""
    sections = ["top_urls", "status", "top_ips", "hourly"]
    order = F.create_map(*[x for i, s in enumerate(sections) for x in (F.lit(s), F.lit(i))])
    body = report.select(
        F.try_element_at(order, F.col("report")).alias("s"),
        F.col("rank").alias("r"),
        F.concat(F.col("item"), F.lit(": "), F.col("count").cast("string")).alias("value"),
    )
    heads = report.select("report").distinct().select(
        F.try_element_at(order, F.col("report")).alias("s"),
        F.lit(0).alias("r"),
        F.concat(F.lit("== "), F.col("report"), F.lit(" ==")).alias("value"),
    )
    # a few dozen rows: sorted inside one partition, no range shuffle
    return body.unionByName(heads).coalesce(1).sortWithinPartitions("s", "r").select("value")


def run_log_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """The strict log report over a table of lines, written under ``out_dir``
    (replacing old output) as a text file with a heading per section, then one
    'item: count' line per row. Returns the report's rows.

    The counts of every item are stored in ``counts``, so that the four
    sections read a small table instead of each parsing the log again.
    """
    counts = materialize(strict_report_counts(lines), os.path.join(out_dir, "counts"))
    report = materialize(rank_report(counts), os.path.join(out_dir, "rows"))
    write_lines(report_text(report), os.path.join(out_dir, "report"))
    return report


def access_log_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole strict log report: top 5 URLs, statuses, top 5 clients, hourly."""
    return run_log_report(_lines(spark, tables_dir), out_dir or work_dir(spark, "access_log_report"))


def referrer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 10 most frequent referrers and user agents, written as a table."""
    top = ops.top_referrers_and_agents(_lines(spark, tables_dir))
    return materialize(top, out_dir or work_dir(spark, "referrer_report"))


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which more than twice the usual share of requests failed."""
    return ops.error_incidents(_strict(spark, tables_dir))


def visits_during_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits hit by a period of instability, with their requests and errors in it."""
    buckets = materialize(ops.request_buckets(_strict(spark, tables_dir)), work_dir(spark, "visits_during_incidents"))
    return ops.visits_during_incidents(buckets)


def add_visitor_days(lines: DataFrame, store_dir: str) -> None:
    """Add the daily visitor sketches of new log lines to those stored in ``store_dir``."""
    write_parquet(ops.daily_visitor_sketches(ops.parse_strict(lines)), store_dir, mode="append")


def visitors_in_any_period(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Requests and estimated distinct clients in every range of days, from stored daily sketches."""
    store = store_dir or work_dir(spark, "visitor_days")
    add_visitor_days(_lines(spark, tables_dir), store)
    return ops.visitors_by_period(spark.read.parquet(store))


REQUESTS_SCHEMA = (
    "host string, received_at timestamp_ntz, requested_at timestamp_ntz, ip string, user_name string, "
    "method string, path string, query string, status int, size bigint"
)


def add_deliveries(rows: DataFrame, path: str) -> None:
    """Append the rows whose host, arrival and ``line_id`` the table at ``path`` doesn't hold yet.

    The table is partitioned by day of arrival, and only the days that the
    rows span are searched.
    """
    stored = read_if_written(rows.sparkSession, path)
    if stored is not None:
        span = rows.agg(F.min("received_at").cast("date").alias("first"), F.max("received_at").cast("date").alias("last")).first()
        day = F.col("received_day")
        known = stored.where(day.isNull() | day.between(span["first"], span["last"])).alias("known")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("host", "received_at", "line_id")]
        rows = rows.alias("new").join(known, same, "left_anti")
    by_day = rows.withColumn("received_day", F.to_date("received_at")).hint("rebalance", "received_day")
    by_day.write.mode("append").partitionBy("received_day").parquet(path)


def load_requests(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load log lines into the tables ``requests`` and ``quarantine`` under ``out_dir``.

    Each delivery (host, arrival and line) is loaded once, however often it
    comes in this load or later ones; so a load that broke off can simply be
    run again. Returns all requests loaded so far.
    """
    spark = lines.sparkSession
    deliveries = materialize(lines.select("host", "received_at", "value").distinct(), work_dir(spark, "deliveries"))
    requests = os.path.join(out_dir, "requests")
    add_deliveries(ops.parse_requests(deliveries), requests)
    add_deliveries(ops.quarantine_requests(deliveries), os.path.join(out_dir, "quarantine"))
    return spark.read.schema(REQUESTS_SCHEMA).parquet(requests).drop("received_day")


def access_log_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivered request once, with times in UTC; other lines are set aside."""
    return load_requests(_lines(spark, tables_dir), out_dir or work_dir(spark, "access_log_load"))


def visit_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of URLs that at least two visits, and one in 1000, have in common."""
    visits = materialize(graph.visits(_strict(spark, tables_dir)), work_dir(spark, "visits"))
    return paths.frequent_paths(materialize(paths.visit_steps(visits), work_dir(spark, "visit_patterns")))


def late_line_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: how late its lines arrive, to set how long streams must wait."""
    return ops.arrival_delays(_strict(spark, tables_dir))


LENIENT_COUNTS_SPARK_SQL = """
SELECT url, status, hour, ip, count(*) AS n, grouping_id(url, status, hour, ip) AS g
FROM logs
GROUP BY GROUPING SETS ((url), (status), (hour), (hour, ip))
"""


def lenient_report_counts(parsed: DataFrame) -> DataFrame:
    """One pass over the parsed lines, exposed as the SQL view ``logs``: row
    counts per URL, per status, per hour and per (hour, client).

    Grouping sets make this a single scan and a single shuffle; the result
    is small (distinct URLs, statuses, hours and hour-client pairs), and the
    four reports are cut from it.
    """
    parsed.createOrReplaceTempView("logs")
    return parsed.sparkSession.sql(LENIENT_COUNTS_SPARK_SQL)


def lenient_reports(counts: DataFrame, k_urls: int = 10) -> dict[str, DataFrame]:
    """The four reports of the lenient log job from ``lenient_report_counts``.

    Each is (report, item, count, rank): the ``k_urls`` most requested
    non-empty URLs; every status (digits; a null status is one row with a
    null item); requests per hour; distinct clients per hour. Hour items are
    the hour number and are ranked by hour.
    """
    # grouping_id bits follow (url, status, hour, ip): 1 marks a column left out
    url_counts = counts.where((F.col("g") == 0b0111) & (F.col("url") != "")).select(
        F.lit("top_urls").alias("report"), F.col("url").alias("item"), F.col("n").alias("count")
    )
    top = top_k(url_counts, k_urls, [F.desc("count"), F.asc("item")])
    by_count = Window.orderBy(F.desc("count"), F.asc_nulls_last("item"))  # at most 1000 statuses
    status = counts.where(F.col("g") == 0b1011).select(
        F.lit("status").alias("report"), F.col("status").cast("string").alias("item"), F.col("n").alias("count")
    ).withColumn("rank", F.row_number().over(by_count))
    by_hour = Window.orderBy("hour")  # at most 24 hours
    hourly = counts.where((F.col("g") == 0b1101) & F.col("hour").isNotNull()).select(
        F.lit("hourly").alias("report"), F.col("hour").cast("string").alias("item"), F.col("n").alias("count"),
        F.row_number().over(by_hour).alias("rank"),
    )
    unique = (
        counts.where((F.col("g") == 0b1100) & F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.lit("hourly_unique_ips").alias("report"), F.col("hour").cast("string").alias("item"), "count",
            F.row_number().over(by_hour).alias("rank"),
        )
    )

    def typed(df: DataFrame) -> DataFrame:
        return df.select("report", "item", F.col("count").cast("bigint"), F.col("rank").cast("int"))

    return {"top_urls": typed(top), "status": typed(status), "hourly": typed(hourly),
            "hourly_unique_ips": typed(unique)}


def access_log_spark_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole lenient log job: parse every line, expose the parsed lines as
    the SQL view ``logs``, count them in one pass and write the four reports
    as their own Parquet folders (replacing old output).

    Returns the union of the reports, read back from the written folders.
    """
    out = out_dir or work_dir(spark, "access_log_spark_report")
    parsed = ops.parse_lenient(_lines(spark, tables_dir)).select("ip", "url", "status", "hour")
    counts = materialize(lenient_report_counts(parsed), os.path.join(out, "counts"))
    parts = [materialize(df, os.path.join(out, name)) for name, df in lenient_reports(counts).items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def url_transition_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of URLs over consecutive requests of each client (damping 0.85)."""
    visits = materialize(graph.visits(_strict(spark, tables_dir)), work_dir(spark, "visits"))
    return graph.pagerank(graph.transition_edges(visits), visits.select("url"))


def client_traffic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients grouped into four traffic profiles by hourly shape and volume."""
    return learn.client_traffic_clusters(_strict(spark, tables_dir), k=4)
