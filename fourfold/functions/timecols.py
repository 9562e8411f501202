"""Zone-free arithmetic on wall-clock (TIMESTAMP_NTZ) times.

Casting a wall-clock time to an instant, or diffing two of them with
``timestamp_diff``, goes through the session time zone, so a daylight-saving
gap moves results by an hour. These helpers count microseconds from fields
that have no zone (the date and the clock reading), so results are the same
in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"
_US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_micros(t: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, no zone."""
    ts = _col(t)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * _US_PER_DAY + clock + seconds


def from_wall_micros(us: Column | str) -> Column:
    """The wall-clock time ``us`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", _col(us), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def as_event_time(t: Column | str) -> Column:
    """A TIMESTAMP whose epoch microseconds equal the wall-clock reading.

    Structured Streaming watermarks need TIMESTAMP; reading the wall clock
    as UTC keeps ``window()`` boundaries on the written minutes and hours.
    """
    return F.timestamp_micros(wall_micros(t))


def event_time_to_wall(ts: Column | str) -> Column:
    """Inverse of ``as_event_time``."""
    return from_wall_micros(F.unix_micros(_col(ts)))


def truncate_to_minute(t: Column | str) -> Column:
    """A wall-clock time with its seconds dropped.

    ``date_trunc`` would pass a TIMESTAMP_NTZ through the session time zone,
    which moves times inside a daylight-saving gap; this rebuilds the value
    from its own fields instead.
    """
    ts = _col(t)
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))
