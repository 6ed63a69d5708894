"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc` and `timestamp_diff` convert these values through the session time zone, which shifts
them near daylight saving transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_add,
    transform,
    trunc,
    unix_date,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_at(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, treating naive values as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return to_micros(moment - _EPOCH)


def _epoch() -> Column:
    return lit(_EPOCH.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def count_whole_intervals(micros: Column, interval: timedelta) -> Column:
    """Floor-divide `micros` by `interval`, rounding down for negative values too."""
    interval_micros = lit(to_micros(interval))
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def week_start(time: Column) -> Column:
    """Return the Monday of the week containing `time`."""
    return trunc(time.cast("date"), "week")


def day_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    days = sequence(unix_date(start_date), unix_date(end_date))
    return transform(days, lambda day: date_from_unix_date(day))
