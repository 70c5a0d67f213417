"""Dates and times as they arrive in the raw files.

The raw files carry dates as text.  Parsing is strict: a value parses only when
the whole text has the expected shape *and* names a real calendar day;
everything else becomes NULL instead of failing the job (``try_*`` functions are
ANSI-safe).  A regular-expression guard states the accepted shape explicitly,
so lenient parser corners (short years, trailing text) can never slip through.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakebatch.functions._util import as_column

# Month/day/four-digit year, zero padding optional: 7/1/2017 or 07/01/2017.
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Compact yyyyMMdd, exactly eight digits: 20170701.
COMPACT_DATE_SHAPE = r"^[0-9]{8}\z"
# Local wall-clock time yyyy-MM-dd HH:mm:ss.
LOCAL_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# 12-hour clock h:mm:ss AM|PM, hour 1-12 with optional leading zero.
TIME_12H_SHAPE = r"^(0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)\z"


def parse_us_date(c: Column | str) -> Column:
    """``M/d/yyyy`` text (padded or not) to a date; anything else is NULL."""
    c = as_column(c).cast("string")
    return F.when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text (or a number with those digits) to a date; else NULL."""
    c = as_column(c).cast("string")
    return F.when(c.rlike(COMPACT_DATE_SHAPE), F.try_to_date(c, "yyyyMMdd"))


def parse_local_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` local time to a timezone-free timestamp.

    The result is ``timestamp_ntz``: the wall clock as written, with no session
    time zone shift and no daylight-saving gaps.
    """
    c = as_column(c).cast("string")
    return F.when(c.rlike(LOCAL_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def local_hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, still ``timestamp_ntz``.

    Built from the clock fields, so no time zone is involved (``date_trunc``
    would return a zoned timestamp and shift times in daylight-saving gaps).
    """
    ts = as_column(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date (``Saturday``); NULL stays NULL."""
    return F.date_format(as_column(d), "EEEE")


def hour_of_12h_time(c: Column | str) -> Column:
    """Hour 0-23 of a ``h:mm:ss AM|PM`` time; 12 AM is 0 and 12 PM is 12."""
    c = as_column(c)
    h12 = F.regexp_extract(c, TIME_12H_SHAPE, 1).try_cast("int")
    pm = F.regexp_extract(c, TIME_12H_SHAPE, 4) == F.lit("PM")
    hour = (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(c.rlike(TIME_12H_SHAPE), hour.cast("int"))


_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
_COMPACT = re.compile(r"^[0-9]{8}$")


def iso_to_snapshot(iso_date: str) -> str:
    """``2018-03-26`` to the snapshot name ``20180326``; malformed input raises."""
    if not isinstance(iso_date, str) or not _ISO.match(iso_date):
        raise ValueError(f"not an ISO date yyyy-MM-dd: {iso_date!r}")
    return _dt.date.fromisoformat(iso_date).strftime("%Y%m%d")


def snapshot_of_today(today: _dt.date | None = None) -> str:
    """Snapshot name of the current local date (or of ``today`` when given)."""
    return (today or _dt.date.today()).strftime("%Y%m%d")


def validate_snapshot(day: str) -> str:
    """Return ``day`` if it is a real ``yyyyMMdd`` date, else raise ValueError."""
    if not isinstance(day, str) or not _COMPACT.match(day):
        raise ValueError(f"snapshot day must be yyyyMMdd: {day!r}")
    _dt.datetime.strptime(day, "%Y%m%d")
    return day


def snapshot_days(first: str, last: str) -> list[str]:
    """All ``yyyyMMdd`` days from ``first`` to ``last`` inclusive."""
    a = _dt.datetime.strptime(validate_snapshot(first), "%Y%m%d").date()
    b = _dt.datetime.strptime(validate_snapshot(last), "%Y%m%d").date()
    if b < a:
        raise ValueError(f"empty day range {first}..{last}")
    return [(a + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]
