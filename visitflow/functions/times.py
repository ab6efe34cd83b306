"""Zone-free time conversions.

Every conversion here is plain arithmetic on wall times, so results never
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)

# yyyy-MM-dd followed by an hour, minute and second of one or two digits.
CLOCK_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def wall_literal(t: dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so that no time zone applies."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Timestamps count microseconds in 64 bits, which bounds the seconds they hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000 - 1


def epoch_to_wall(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall time without zone; NULL where no timestamp can hold them."""
    held = F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    return F.timestamp_add("SECOND", held, wall_literal(_EPOCH))


def wall_to_epoch(wall: Column) -> Column:
    """The epoch seconds of a UTC wall time without zone."""
    return F.timestamp_diff("SECOND", wall_literal(_EPOCH), wall)


def parse_clock_text(text: Column) -> Column:
    """``yyyy-MM-dd H:m:s`` text as timestamp_ntz; NULL unless a real date and time.

    Hour, minute and second may have one or two digits. The text is never
    shifted by a time zone.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, CLOCK_TEXT_PATTERN, i).cast("int")

    matches = text.rlike(CLOCK_TEXT_PATTERN)
    in_range = (part(4) < 24) & (part(5) < 60) & (part(6) < 60)
    return F.when(
        matches & in_range,
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def compact_date_text(yyyymmdd: Column) -> Column:
    """``yyyyMMdd`` text rewritten as ``yyyy-MM-dd`` text."""
    return F.date_format(compact_date(yyyymmdd), "yyyy-MM-dd")


def compact_date(yyyymmdd: Column) -> Column:
    """``yyyyMMdd`` text as a calendar date (NULL when not a date)."""
    return F.try_to_date(yyyymmdd, "yyyyMMdd")


def clock_on_date(day: Column, hour: Column, minute: Column) -> Column:
    """The given date at hour:minute:00, without rolling past midnight into a new field."""
    minutes = hour.cast("long") * 60 + minute.cast("long")
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def midnight_before(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    d = as_of - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day)


def text_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date (NULL when not a date)."""
    return F.try_to_date(text, "yyyy-MM-dd")


def file_date(file_name: Column) -> Column:
    """The first ``yyyy-MM-dd`` found in a file name, as a date."""
    return text_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1))
