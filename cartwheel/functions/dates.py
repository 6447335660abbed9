"""Day parsing and month arithmetic for subscription periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period exports write days as d-MMM-yy: a day of one or two digits, an English
# month abbreviation in any case, and a two-digit year meaning 20yy.
DAY_FORMAT = "d-MMM-yy"
DAY_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"

# The months that monthly subscription reports cover unless told otherwise.
FIRST_MONTH = dt.date(2022, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)


def parse_day(
    text: Column | str, fmt: str = DAY_FORMAT, shape: str | None = DAY_SHAPE, strict: bool = False
) -> Column:
    """Parse a day string; anything malformed or impossible (31-Feb) gives null.

    ``shape`` guards the text before parsing, so the formatter's lenient digit
    counts cannot accept, say, a three-digit day. With ``strict`` a text that
    does not parse fails the query instead (under ANSI mode), for inputs that
    must never hold bad days.
    """
    c = F.col(text) if isinstance(text, str) else text
    if strict:
        return F.to_date(c, fmt)
    parsed = F.try_to_date(c, fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def month_start(day: Column | str) -> Column:
    """First day of the day's month."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def first_month_on_or_after(day: Column | str) -> Column:
    """The first first-of-month that is not before ``day``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.when(F.dayofmonth(c) == 1, c).otherwise(F.add_months(F.trunc(c, "month"), 1))


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3600)) * F.lit(3600))
