"""Timestamp construction, calendar parts and cyclical encodings.

Every timestamp in the product is a naive wall-clock ``timestamp_ntz``.  The
builders here never go through a zoned type, so results do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerocast.functions.parsing import strip_blanks

FEED_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Midnight of a date, null for an impossible date such as 31 September."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero)


def assemble_timestamp(year, month, day, hour) -> Column:
    """Hour ``hour`` (1-24) of a day: midnight plus that many hours.

    Hour 24 rolls into the next day (``2025-12-31`` hour 24 is
    ``2026-01-01 00:00``); an impossible date gives null.
    """
    return F.timestamp_add("HOUR", _col(hour), day_start(year, month, day))


def parse_feed_time(c: str | Column) -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` text as a timestamp; null if unreadable or impossible."""
    s = strip_blanks(c)
    iso = F.regexp_replace(s, FEED_TIME, "$3-$2-$1 $4:$5:$6")
    return F.when(s.rlike(FEED_TIME), iso.try_cast("timestamp_ntz"))


def floor_feed_time(c: str | Column) -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` text and cut it down to the hour."""
    s = strip_blanks(c)
    hour = F.regexp_replace(s, FEED_TIME, "$3-$2-$1 $4:00:00")
    return F.when(parse_feed_time(s).isNotNull(), hour.try_cast("timestamp_ntz"))


def as_timestamp(value: str | dt.datetime) -> Column:
    """A naive timestamp literal from text (``2026-01-01 00:00:00``) or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def shift_back(as_of: str | dt.datetime, amount: int, unit: str = "hours") -> Column:
    """``as_of`` minus a span; months are calendar months clamped to the month end."""
    units = {"hours": "HOUR", "hour": "HOUR", "days": "DAY", "day": "DAY",
             "months": "MONTH", "month": "MONTH"}
    if unit not in units:
        raise ValueError(f"unit must be hours, days or months, not {unit!r}")
    return F.timestamp_add(units[unit], F.lit(-int(amount)), as_timestamp(as_of))


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def months_before(as_of: str | dt.datetime, months: int) -> dt.datetime:
    """Calendar-month subtraction on the driver, day clamped to the month end."""
    t = to_datetime(as_of)
    idx = t.year * 12 + (t.month - 1) - months
    year, month = divmod(idx, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return t.replace(year=year, month=month, day=min(t.day, last_day))


def day_of_week(ts: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """hour, day, month, year, day_of_week and weekend of a timestamp column."""
    t = _col(ts)
    dow = day_of_week(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "month": F.month(t),
        "year": F.year(t),
        "day_of_week": dow,
        "weekend": (dow >= 5).cast("int"),
    }


def cyclical_columns(hour: str | Column, month: str | Column, dow: str | Column) -> dict[str, Column]:
    """Sine and cosine of hour/24, month/12 and weekday/7 turns of the circle."""
    two_pi = 2 * math.pi
    h, m, d = _col(hour), _col(month), _col(dow)
    return {
        "hour_sin": F.sin(two_pi * h / 24),
        "hour_cos": F.cos(two_pi * h / 24),
        "month_sin": F.sin(two_pi * m / 12),
        "month_cos": F.cos(two_pi * m / 12),
        "dow_sin": F.sin(two_pi * d / 7),
        "dow_cos": F.cos(two_pi * d / 7),
    }
