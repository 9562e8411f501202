"""Column expressions that parse web-server access-log lines.

Two parsers exist because the two log jobs accept different lines:

* The **strict** parser matches one anchored pattern,
  ``C - - [T] "M U P" S Z`` with trailing text allowed. A line that fails it
  is left out of every strict report.
* The **lenient** parser runs six independent extractions and keeps every
  line; a field that is missing becomes ``''`` (text) or null (numbers).

The written time is never converted between zones: the hour of a line is the
hour printed in it, whatever its offset and whatever the session time zone.
The wall-clock time is rebuilt from its parts with ``try_make_timestamp_ntz``,
which also rejects dates that do not exist (``30/Feb``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fourfold.functions.tokenize import WHITESPACE_CLASS

# One non-whitespace character (whitespace in the Python sense).
_NS = f"[^{WHITESPACE_CLASS}]"

# Strict pattern, anchored at the start only. Groups: client, time, method,
# url, protocol, status, size.
STRICT_PATTERN = (
    rf'^({_NS}+) - - \[([^\]]*)\] "({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]+) ([0-9]+)'
)

# A strict line that goes on with a quoted referrer and a quoted user agent.
REFERRED_PATTERN = STRICT_PATTERN + ' "[^"]*" "[^"]*"'

# A request with or without a logged-in user and a size. Groups as above, with
# the identity and the user after the client.
REQUEST_PATTERN = (
    rf'^({_NS}+) ({_NS}+) ({_NS}+) \[([^\]]*)\] "({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]+) ([0-9]+|-)'
)

# Lenient extractions, each applied on its own.
LENIENT_IP = rf"^({_NS}+)"
LENIENT_TS = r"\[([^\]]*)\]"
LENIENT_METHOD = rf'^[^"]*"({_NS}+)'
LENIENT_URL = rf'^[^"]*"{_NS}+ ({_NS}+)'
LENIENT_STATUS = r'" ([0-9]{3})'
LENIENT_SIZE = r'" [0-9]{3} ([0-9]+)'

# English month abbreviations as written in access logs, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# dd/Mon/yyyy:HH:mm:ss with every field in range except the day of month,
# which try_make_timestamp_ntz checks against the calendar.
_DATE_TIME = (
    r"[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
# The whole time field with a numeric offset, as the strict reports demand.
WITH_OFFSET_PATTERN = "^" + _DATE_TIME + r" [+-][0-9]{4}\z"
# A time field that only has to start with a date-time (lenient reports).
PREFIX_PATTERN = "^" + _DATE_TIME


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(abbrev: Column) -> Column:
    pairs = []
    for i, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), abbrev)


def _clock_parts(ts: Column) -> list[Column]:
    # Fixed positions of dd/Mon/yyyy:HH:mm:ss; callers check the shape first.
    return [
        F.substring(ts, 8, 4).cast("int"),
        _month_number(F.substring(ts, 4, 3)),
        F.substring(ts, 1, 2).cast("int"),
        F.substring(ts, 13, 2).cast("int"),
        F.substring(ts, 16, 2).cast("int"),
        F.substring(ts, 19, 2).cast("int"),
    ]


def _wall_clock(ts: Column) -> Column:
    return F.try_make_timestamp_ntz(*_clock_parts(ts))


def written_time(ts_raw: Column | str) -> Column:
    """Local date-time written in a strict time field, or null.

    The field must be exactly ``dd/Mon/yyyy:HH:mm:ss +hhmm`` (or ``-hhmm``)
    and name a real calendar date. The offset is ignored.
    """
    ts = _col(ts_raw)
    return F.when(ts.rlike(WITH_OFFSET_PATTERN), _wall_clock(ts))


def written_time_utc(ts_raw: Column | str) -> Column:
    """The strict written time (see ``written_time``) moved to UTC by its offset."""
    ts = _col(ts_raw)
    minutes = F.substring(ts, 23, 2).try_cast("int") * 60 + F.substring(ts, 25, 2).try_cast("int")
    ahead = F.when(F.substring(ts, 22, 1) == "-", -minutes).otherwise(minutes)
    return F.timestamp_add("MINUTE", -ahead, written_time(ts))


def _real_date_time(ts: Column, shape: str) -> Column:
    """True when ``ts`` has the ``shape`` and names a real calendar date.

    Days 1-28 exist in every month, so only days 29-31 need the calendar
    check, which builds a timestamp; most lines skip it.
    """
    day = F.substring(ts, 1, 2).cast("int")
    return ts.rlike(shape) & F.when(day <= 28, F.lit(True)).otherwise(_wall_clock(ts).isNotNull())


def written_hour(ts_raw: Column | str) -> Column:
    """The hour written in a strict time field, or null (see ``written_time``)."""
    ts = _col(ts_raw)
    return F.when(_real_date_time(ts, WITH_OFFSET_PATTERN), F.substring(ts, 13, 2).cast("int"))


def written_hour_prefix(ts_raw: Column | str) -> Column:
    """The hour when the field starts with a real date-time, or null."""
    ts = _col(ts_raw)
    return F.when(_real_date_time(ts, PREFIX_PATTERN), F.substring(ts, 13, 2).cast("int"))


def written_instant(ts_raw: Column | str) -> Column:
    """The strict written time as a TIMESTAMP that reads the wall clock as UTC.

    Its epoch microseconds equal the written local time's, so differences
    and fixed-width buckets of it are wall-clock arithmetic, with no session
    time zone involved; Structured Streaming watermarks also accept it.
    """
    ts = _col(ts_raw)
    return F.when(ts.rlike(WITH_OFFSET_PATTERN), F.try_make_timestamp(*_clock_parts(ts), F.lit("UTC")))


def strict_match(value: Column | str) -> Column:
    """True when the line matches the strict pattern from its first character."""
    return _col(value).rlike(STRICT_PATTERN)


def strict_parts(value: Column | str = "value") -> dict[str, Column]:
    """The seven strict fields as text, for lines that match ``strict_match``,
    and ``rest``: the line from its size on.

    A matching line has a fixed shape, so its fields are cut out with plain
    string functions instead of one regular-expression pass per field: the
    client has no spaces, so the first `` - - [`` follows it; the time field
    ends at the first ``]``; method, URL, protocol-and-quote and status are
    single-space-separated tokens; the size is the leading digits of the
    rest. On a line that does not match, the values are meaningless.
    """
    v = _col(value)
    after_open = F.substring(v, F.instr(v, " - - [") + 6, 1 << 30)
    return {"ip": F.substring_index(v, " ", 1), **_parts_from_time(after_open)}


def _parts_from_time(after_open: Column) -> dict[str, Column]:
    """The fields of a matching line from its time on, given the text after ``[``."""
    ts_raw = F.substring_index(after_open, "]", 1)
    request = F.substring(after_open, F.length(ts_raw) + 4, 1 << 30)  # after '] "'
    tokens = F.split(request, " ", 5)
    proto_quote = tokens[2]
    return {
        "ts_raw": ts_raw,
        "method": tokens[0],
        "url": tokens[1],
        "protocol": F.substring(proto_quote, 1, F.length(proto_quote) - 1),
        "status": tokens[3],
        "size": F.regexp_extract(tokens[4], "^[0-9]+", 0),
        "rest": tokens[4],
    }


def strict_field(value: Column | str, name: str) -> Column:
    """One strict field, as text (see ``strict_parts``)."""
    return strict_parts(value)[name]


def strict_fields(value: Column | str = "value") -> list[Column]:
    """All strict fields, typed, plus ``hour``; apply to matching lines only.

    Column pruning keeps only the fields a query uses.
    """
    parts = strict_parts(value)
    return [
        parts["ip"].alias("ip"),
        parts["ts_raw"].alias("ts_raw"),
        parts["method"].alias("method"),
        parts["url"].alias("url"),
        parts["protocol"].alias("protocol"),
        parts["status"].try_cast("int").alias("status"),
        parts["size"].try_cast("bigint").alias("size"),
        written_hour(parts["ts_raw"]).alias("hour"),
    ]


def request_fields(value: Column | str = "value") -> list[Column]:
    """The typed fields of a line that matches ``REQUEST_PATTERN``.

    ``-`` as user or size is null, and so is a number too large for its
    column. The URL is cut at its first ``?`` into path and query.
    """
    lead = F.split(_col(value), " ", 4)
    parts = _parts_from_time(F.substring(lead[3], 2, 1 << 30))
    url = parts["url"]
    mark = F.instr(url, "?")
    return [
        written_time_utc(parts["ts_raw"]).alias("requested_at"),
        lead[0].alias("ip"),
        F.nullif(lead[2], F.lit("-")).alias("user_name"),
        parts["method"].alias("method"),
        F.substring_index(url, "?", 1).alias("path"),
        F.when(mark > 0, F.substring(url, mark + 1, 1 << 30)).alias("query"),
        parts["status"].try_cast("int").alias("status"),
        parts["size"].try_cast("bigint").alias("size"),
    ]


def referrer_and_agent(value: Column | str = "value") -> list[Column]:
    """``referrer`` and ``user_agent`` of lines that match ``REFERRED_PATTERN``."""
    quoted = F.split(strict_field(value, "rest"), '"', 5)
    return [quoted[1].alias("referrer"), quoted[3].alias("user_agent")]


def lenient_fields(value: Column | str = "value") -> list[Column]:
    """The six independent extractions plus ``hour``; keeps every line."""
    v = _col(value)
    ts_raw = F.regexp_extract(v, LENIENT_TS, 1)
    return [
        F.regexp_extract(v, LENIENT_IP, 1).alias("ip"),
        ts_raw.alias("ts_raw"),
        F.regexp_extract(v, LENIENT_METHOD, 1).alias("method"),
        F.regexp_extract(v, LENIENT_URL, 1).alias("url"),
        F.regexp_extract(v, LENIENT_STATUS, 1).try_cast("int").alias("status"),
        F.regexp_extract(v, LENIENT_SIZE, 1).try_cast("bigint").alias("size"),
        written_hour_prefix(ts_raw).alias("hour"),
    ]


def is_error(status: Column | str) -> Column:
    """HTTP 4xx or 5xx."""
    return _col(status).between(400, 599)
