"""Timestamp arithmetic in exchange local time (TIMESTAMP_NTZ).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving time gap. The functions here are independent of the session time zone.
"""

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, floor, lit, pmod, when

from tickloom.functions.columns import ColumnOrName, column
from tickloom.market import SESSIONS

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_SECONDS_BEFORE_1970 = (datetime(1970, 1, 1) - datetime.min).days * DAY
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def seconds(clock: time) -> int:
    """Convert a time of day to seconds since midnight."""
    return clock.hour * HOUR + clock.minute * MINUTE + clock.second


def timestamp_ntz_literal(dt: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ'{dt.isoformat(sep=' ')}'")


def add_seconds(ts: ColumnOrName, count: Column | int) -> Column:
    return column(ts) + expr("INTERVAL '1' SECOND") * count


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970. Counting from year 1 makes the cast floor pre-1970 values too."""
    return (column(ts) - timestamp_ntz_literal(datetime.min)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_1970


def from_epoch_seconds(count: ColumnOrName) -> Column:
    return add_seconds(timestamp_ntz_literal(datetime(1970, 1, 1)), column(count))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970."""
    return call_function(
        "div",
        column(ts) - timestamp_ntz_literal(datetime(1970, 1, 1)),
        expr(_MICROSECOND),
    )


def from_epoch_micros(count: ColumnOrName) -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + expr(_MICROSECOND) * column(
        count
    )


def time_bucket_index(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return floor(epoch_seconds(ts) / bucket_seconds)


def floor_time(ts: ColumnOrName, bucket_seconds: int = MINUTE) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned time bucket."""
    return from_epoch_seconds(time_bucket_index(ts, bucket_seconds) * bucket_seconds)


def date_of(ts: ColumnOrName = "ts") -> Column:
    return column(ts).cast("date")


def at_time(day: ColumnOrName, clock: time) -> Column:
    """Combine the date part of ``day`` (a date or timestamp) with the given time of day."""
    return add_seconds(date_of(day).cast("timestamp_ntz"), seconds(clock))


def second_of_day(ts: ColumnOrName = "ts") -> Column:
    return pmod(epoch_seconds(ts), lit(DAY))


def is_time_between(ts: ColumnOrName, start: time, end: time) -> Column:
    """Check whether the time of day is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return second_of_day(ts).between(seconds(start), seconds(end) - 1)


def session_hours(exchange: ColumnOrName) -> tuple[Column, Column]:
    """Return the session open and close as seconds since midnight. Unknown exchanges default to the full day."""
    session_open, session_close = lit(0), lit(DAY)
    for code, (start, end) in SESSIONS.items():
        matches = column(exchange) == code
        session_open = when(matches, seconds(start)).otherwise(session_open)
        session_close = when(matches, seconds(end)).otherwise(session_close)
    return session_open, session_close


def in_session(ts: ColumnOrName, exchange: ColumnOrName) -> Column:
    session_open, session_close = session_hours(exchange)
    return second_of_day(ts).between(session_open, session_close - 1)
