"""UTC date and time helpers for days, weeks, 15-minute buckets and the periods that a run covers.

All calculations use epoch seconds, so results are independent of the session and system time zones.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
)

from feedgauge.functions.columns import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

DatetimeLike = datetime | str


def seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return int(duration.total_seconds())


def as_utc(moment: DatetimeLike) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def floor_datetime(moment: DatetimeLike, width: timedelta) -> datetime:
    """Round `moment` down to the start of its bucket of size `width`."""
    instant = as_utc(moment)
    return instant - (instant - EPOCH) % width


@dataclass(frozen=True)
class Period:
    """The half-open time interval [`start`, `end`). If `start` is None, there is no lower bound."""

    start: datetime | None
    end: datetime

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Return whether a timestamp is in the period, using simple comparisons to allow Parquet predicate pushdown."""
        before_end = column(timestamp) < lit(as_utc(self.end))
        return (
            before_end
            if self.start is None
            else (column(timestamp) >= lit(as_utc(self.start))) & before_end
        )


def before(moment: DatetimeLike) -> Period:
    """Return the period covering all history before `moment`."""
    return Period(None, as_utc(moment))


def last_complete_days(as_of: DatetimeLike, days: int) -> Period:
    """Return the period covering the last `days` complete days, excluding the partial day containing `as_of`."""
    today = floor_datetime(as_of, DAY)
    return Period(today - days * DAY, today)


def closed_buckets(
    as_of: DatetimeLike, lookback: timedelta = DAY, width: timedelta = BUCKET
) -> Period:
    """Return the period of closed buckets in the `lookback` window, excluding the open bucket containing `as_of`."""
    end = floor_datetime(as_of, width)
    return Period(end - lookback, end)


def floor_timestamp(timestamp: ColumnOrName, width: timedelta = BUCKET) -> Column:
    """Round a timestamp down to the start of its bucket."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds(width)))


def shift(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of DST transitions in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / seconds(DAY)).cast("int")
    )


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return timestamp_seconds(unix_date(day).cast("long") * seconds(DAY))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, pmod(unix_date(day) + EPOCH.weekday(), 7))


def slot_of_day(timestamp: ColumnOrName, width: timedelta = BUCKET) -> Column:
    """Return the zero-based index of a timestamp's slot within its UTC day, for slots of size `width`."""
    return floor(pmod(unix_seconds(timestamp), seconds(DAY)) / seconds(width))


def bucket_starts_before(
    end: ColumnOrName, lookback: timedelta = DAY, width: timedelta = BUCKET
) -> Column:
    """Return an array of bucket start times in the `lookback` window ending at the bucket boundary `end`."""
    offsets = sequence(lit(lookback // width).cast("long"), lit(1))
    return transform(
        offsets,
        lambda offset: timestamp_seconds(unix_seconds(end) - offset * seconds(width)),
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, with fractional seconds only when they are non-zero."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string without a time zone as UTC, returning null if it is invalid."""
    return concat(column(text), lit("Z")).try_cast("timestamp_ltz")
