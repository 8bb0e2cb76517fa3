"""Event-time expressions.

Event time arrives as epoch seconds. Everything here is plain arithmetic on
that number, so results never depend on the session time zone: window starts
are epoch-aligned instants and calendar fields are those of UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event times beyond this many seconds from the epoch count as missing. A Spark
# timestamp holds 9,223,372,036,854 seconds; the margin of some 700 years keeps window
# ends and differences to other times within range too, so that no single record can stop
# a job. ``usage_record_accounting`` counts the records this leaves out of the totals.
MAX_EPOCH_SECONDS = 9_200_000_000_000

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(seconds: Column) -> Column:
    return seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def event_time(seconds: str | Column = "timestamp") -> Column:
    """Epoch seconds as a timestamp; NULL for NULL or unrepresentable input."""
    s = _col(seconds)
    return F.when(_in_range(s), F.timestamp_seconds(s))


def event_time_of(df: DataFrame, name: str = "timestamp") -> Column:
    """Event time of column ``name`` of ``df``, whatever its type.

    Integral columns are epoch seconds (see :func:`event_time`); TIMESTAMP is
    taken as is; TIMESTAMP_NTZ is read as UTC wall-clock time. This is the
    one place where event time is normalised, so archives written with any of
    the three give the same windows.
    """
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.TimestampType):
        return c
    if isinstance(kind, T.TimestampNTZType):
        seconds = F.date_part(F.lit("SECOND"), c)
        return F.make_timestamp(
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC")
        )
    if isinstance(kind, T.IntegralType):
        return event_time(c.cast("bigint"))
    raise TypeError(f"event time column {name!r} has type {kind.simpleString()}")


def utc_calendar(seconds: str | Column = "timestamp") -> dict[str, Column]:
    """UTC year, month, day of month and hour of epoch seconds, as INT columns.

    Computed from whole days since the epoch, so they hold for any session
    time zone and for far-future values such as milliseconds read as seconds.
    """
    s = _col(seconds)
    ok = _in_range(s)
    second_of_day = F.pmod(s, F.lit(_SECONDS_PER_DAY))
    days = ((s - second_of_day) / F.lit(_SECONDS_PER_DAY)).cast("int")
    date = F.when(ok, F.date_from_unix_date(days))
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.when(ok, (second_of_day / F.lit(_SECONDS_PER_HOUR)).cast("int")),
    }


def window_start(t: str | Column, duration: str) -> Column:
    """Start of the epoch-aligned tumbling window of ``duration`` holding ``t``."""
    return F.window(_col(t), duration).start


def timestamp_window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding timestamp ``ts``.

    Works on the microsecond count, so it is the same in every time zone.
    """
    micros = F.unix_micros(_col(ts))
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}


def duration_seconds(duration: str) -> int:
    """Seconds in a duration string such as ``"5 minutes"`` or ``"1 hour"``."""
    amount, unit = duration.split()
    return int(amount) * _UNIT_SECONDS[unit.rstrip("s")]


def to_utc(instant: datetime | str) -> datetime:
    """An instant with any UTC offset, as an aware UTC datetime.

    Strings are ISO 8601 (``2026-02-25T15:30:00+01:00``); a naive value is
    taken to be UTC already.
    """
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def hour_fields(instant: datetime | str) -> dict[str, int]:
    """UTC year, month, day and hour of an instant, to select an archive hour."""
    u = to_utc(instant)
    return {"year": u.year, "month": u.month, "day": u.day, "hour": u.hour}
