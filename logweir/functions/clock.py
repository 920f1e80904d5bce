"""Time arithmetic of the reports.

A span counts unit boundaries crossed: whole milliseconds (or seconds) of the
later time minus those of the earlier one, so 00:00:00.9999 to 00:00:01.0001 is
one second.  Averages of integers truncate toward zero.  Buckets are computed
on epoch microseconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
# Epoch seconds of 2000-01-01 00:00:00 UTC, the origin of report buckets.
Y2K_EPOCH_SECONDS = 946_684_800


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_datetime(value) -> dt.datetime:
    """``value`` as a time; text without a zone is UTC, whatever the local zone."""
    if isinstance(value, dt.datetime):
        return value
    parsed = dt.datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def millis_between(a, b) -> Column:
    """Milliseconds from ``a`` to ``b`` as boundaries crossed (may be negative)."""
    return F.unix_millis(_col(b)) - F.unix_millis(_col(a))


def seconds_between(a, b) -> Column:
    """Seconds from ``a`` to ``b`` as boundaries crossed (may be negative)."""
    return F.unix_seconds(_col(b)) - F.unix_seconds(_col(a))


def int_div(num, den) -> Column:
    """Exact integer division truncated toward zero; null when ``den`` is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, F.call_function("div", num.cast("long"), den.cast("long")))


def truncated_mean(c) -> Column:
    """Aggregate: integer mean of the non-null values, truncated toward zero."""
    c = _col(c)
    return int_div(F.sum(c), F.count(c))


def micros_floor(ts, seconds: int, origin_seconds: int = 0) -> Column:
    """``ts`` floored to a multiple of ``seconds`` counted from ``origin_seconds``."""
    width = int(seconds) * MICROS_PER_SECOND
    origin = int(origin_seconds) * MICROS_PER_SECOND
    shifted = F.unix_micros(_col(ts)) - F.lit(origin)
    return F.timestamp_micros(shifted - F.pmod(shifted, F.lit(width)) + F.lit(origin))


def bucket_start(ts, seconds: int, origin_seconds: int = 0) -> Column:
    """Start of the fixed-width bucket holding ``ts``."""
    return micros_floor(ts, seconds, origin_seconds)


def epoch_date(ts) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def on_days(column: str, rows: DataFrame) -> Column:
    """Whether the time in ``column`` falls on a UTC day on which ``rows`` have one.

    Stretches of days become ranges of time, which reach the scan of a Parquet table.
    """
    days = sorted(r[0] for r in rows.select(epoch_date(column)).distinct().collect() if r[0] is not None)
    stretches = []
    for day in days:
        if stretches and stretches[-1][1] == day:
            stretches[-1][1] = day + dt.timedelta(days=1)
        else:
            stretches.append([day, day + dt.timedelta(days=1)])

    def midnight(day: dt.date) -> Column:
        return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))

    return reduce(Column.__or__, ((F.col(column) >= midnight(a)) & (F.col(column) < midnight(b)) for a, b in stretches),
                  F.lit(False))
