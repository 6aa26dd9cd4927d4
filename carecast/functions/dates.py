"""Clock times, calendar dates and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecast.functions.text import trim_ws

# 12-hour clock then US date, e.g. '8:05 AM 09/01/2025'; the hour may be zero-padded.
CLOCK_PATTERN = "h:mm a M/d/yyyy"
CLOCK_TEXT = "^(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]$"
US_DATE = "M/d/yyyy"
US_DATE_TEXT = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = "yyyy-MM-dd"
# The usual ways to write them, read by cutting the text, which is faster than by pattern.
PLAIN_CLOCK = r"\A(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"
PLAIN_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}\z"
MINUTES_PER_DAY = 1440


def parse_clock(time: Column | str, date: Column | str) -> Column:
    """Zone-less timestamp from a 'h:mm AM' time and a M/d/yyyy date; null on any fault.

    The guard keeps junk such as 'TBD' or '25:10 PM' away from the strict zone-less
    parser, so the result is wall-clock time in any session time zone.
    """
    time, date = _col(time), _col(date)
    text = F.concat(time, F.lit(" "), date)
    pattern = F.lit(CLOCK_PATTERN)
    # Parsing fails slowly, so dates written in another order are turned away first.
    readable = date.contains("/") & F.try_to_timestamp(text, pattern).isNotNull()
    by_pattern = F.when(readable, F.to_timestamp_ntz(text, pattern))
    cut = F.timestamp_add("MINUTE", _minute_of_day(time), _cut_date(date).cast("timestamp_ntz"))
    return F.when(time.rlike(PLAIN_CLOCK) & date.rlike(PLAIN_DATE), cut).otherwise(by_pattern)


def parse_date(col: Column | str) -> Column:
    """Date written M/d/yyyy (zero padding optional) or yyyy-MM-dd; null otherwise."""
    t = trim_ws(col)
    by_pattern = F.when(t.contains("/"), F.try_to_date(t, US_DATE)).otherwise(F.try_to_date(t, ISO_DATE))
    return F.coalesce(_plain_date(_col(col)), by_pattern)


def _plain_date(text: Column) -> Column:
    """Date of a text of the form ``PLAIN_DATE``; null for any other text."""
    return F.when(text.rlike(PLAIN_DATE), _cut_date(text))


def _cut_date(text: Column) -> Column:
    """Date of a text of the form ``PLAIN_DATE``; null if there is no such day."""
    year, month = F.substring(text, -4, 4), F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def _minute_of_day(time: Column) -> Column:
    """Minutes from midnight to a time of the form ``PLAIN_CLOCK``."""
    hour, minute = F.substring_index(time, ":", 1).try_cast("int"), F.substring(time, -5, 2).try_cast("int")
    return hour % 12 * 60 + minute + F.when(F.substring(time, -2, 1).isin("P", "p"), 720).otherwise(0)


def clock_length(start_time: str, start_date: str, end_time: str, end_date: str) -> Column:
    """Minutes between two clock times, right up to whole days; null if either does not parse.

    ``clock_hours`` and ``clock_minutes`` wrap lengths at 24 hours, so for them the dates
    need only be valid.
    """
    times, dates = [F.col(c) for c in (start_time, end_time)], [F.col(c) for c in (start_date, end_date)]
    plain = times[0].rlike(PLAIN_CLOCK) & times[1].rlike(PLAIN_CLOCK)
    # Tested first, so that a step which also parses this date reads it once.
    valid = _plain_date(dates[1]).isNotNull()
    # Most visits end on the day they began.
    valid &= (dates[0] == dates[1]) | _plain_date(dates[0]).isNotNull()
    by_pattern = wall_minutes(parse_clock(start_time, start_date), parse_clock(end_time, end_date))
    # Many visits have no check-out time, and their check-in need not be read then.
    by_pattern = F.when(times[1].isNotNull(), by_pattern)
    return F.when(valid & plain, (_minute_of_day(times[1]) - _minute_of_day(times[0])).cast("bigint")).otherwise(by_pattern)


def wall_minutes(start: Column, end: Column) -> Column:
    """Whole wall-clock minutes from start to end, ignoring daylight saving."""
    return F.timestamp_diff("MINUTE", start, end)


def clock_hours(minutes: Column) -> Column:
    """Hour part of a length that wraps at 24 hours, as the elapsed-time components do."""
    return F.floor(F.pmod(minutes, F.lit(MINUTES_PER_DAY)) / 60).cast("double")


def clock_minutes(minutes: Column) -> Column:
    """Minute part of a length that wraps at 24 hours."""
    return (F.pmod(minutes, F.lit(MINUTES_PER_DAY)) % 60).cast("double")


def month_start(billing_month: Column | str) -> Column:
    """First day of a 'YYYY-MM' billing month."""
    return F.try_to_date(F.concat(_col(billing_month), F.lit("-01")), ISO_DATE)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
