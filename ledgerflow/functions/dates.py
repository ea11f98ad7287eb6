"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which a UTC calendar date starts."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def as_date(value: dt.date | str | None) -> dt.date:
    """A date parameter; ``None`` means the current UTC date."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: dt.datetime | str | None) -> Column:
    """A timestamp parameter as a literal column; ``None`` means now."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    seconds = value.timestamp()
    return F.timestamp_micros(F.lit(int(round(seconds * 1_000_000))))


def lookback_start(as_of: dt.date, lookback_days: int | None) -> Column | None:
    """Midnight UTC of ``as_of`` minus ``lookback_days``; ``None`` for all history."""
    if lookback_days is None:
        return None
    start = as_of - dt.timedelta(days=int(lookback_days))
    return utc_midnight(F.lit(start))


def epoch_millis(ts: Column) -> Column:
    """An instant as epoch milliseconds (event time as a number)."""
    return F.unix_millis(ts)
