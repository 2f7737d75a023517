"""Report periods and UTC day arithmetic.

The usage report measures windows relative to a report date `as_of`:

* ``M(n)``: midnight UTC of `as_of` minus `n` calendar months, the day of
  month clamped to the target month's length (05-31 minus 3 months is
  02-29 in a leap year);
* ``D(n)``: midnight UTC of `as_of` minus `n` days.

Cutoffs are computed once on the client as literals, so Catalyst folds them
and the comparison against the raw timestamp column is pushed into the
Parquet scan.  Day buckets come from epoch microseconds, which makes them
independent of the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value: dt.date | str) -> dt.date:
    """Accept a `date` or an ISO `yyyy-mm-dd` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_cutoff(as_of: dt.date | str, months: int) -> dt.datetime:
    """``M(months)`` as an aware UTC datetime."""
    d = as_date(as_of)
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(d.day, calendar.monthrange(year, month)[1])
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def day_cutoff(as_of: dt.date | str, days: int) -> dt.datetime:
    """``D(days)`` as an aware UTC datetime."""
    d = as_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def epoch_seconds(t: dt.datetime) -> int:
    """Whole epoch seconds of an aware datetime."""
    return int(t.timestamp())


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def peak_display(n: Column, day: Column) -> Column:
    """Peak-day text such as ``85(2024-08-15)``."""
    return F.concat(n.cast("string"), F.lit("("), F.date_format(day, "yyyy-MM-dd"), F.lit(")"))
