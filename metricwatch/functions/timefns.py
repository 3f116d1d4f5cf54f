"""Time arithmetic on ``timestamp_ntz`` columns (read as UTC wall clock)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is involved."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")




def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` wall clock.

    Built from whole days and the time of day, so no session time zone enters
    (zone-aware differences shift by an hour around daylight-saving gaps).
    """
    c = col_of(c)
    days = F.date_diff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * 86_400_000_000 + clock + seconds


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, time-zone free."""
    return epoch_micros(end) - epoch_micros(start)




def plus_seconds(c, seconds) -> Column:
    """``c`` moved by ``seconds`` (an int or a Column); stays ``timestamp_ntz``."""
    secs = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_add("SECOND", secs, col_of(c))


def bucket_start(c, seconds: int = 900) -> Column:
    """Start of the tumbling bucket of width ``seconds`` holding ``c`` (aligned to the epoch).

    Plain microsecond arithmetic: stays ``timestamp_ntz``, stays in generated
    code, and any number of bucket widths can appear in one plan.
    """
    c = col_of(c)
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(int(seconds) * 1_000_000)), c)


def floor_to(value: dt.datetime, seconds: int) -> dt.datetime:
    """Python-side floor of a timestamp to a multiple of ``seconds`` since the epoch."""
    s = int((value - EPOCH).total_seconds())
    return EPOCH + dt.timedelta(seconds=s - s % seconds)


def time_slot(c) -> Column:
    """Time of day in seconds since midnight: the seasonal detector's join key."""
    c = col_of(c)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")
