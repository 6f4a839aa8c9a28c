"""Filter, union and enrich events.

Operators that compare the two services take a single `events` DataFrame, built by `union_events`, whose `source`
column identifies the service each row came from.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from feedgauge.functions.periods import EPOCH, MICROSECOND, Period, as_utc
from feedgauge.sources.schemas import EVENT_DAY, OPTIONAL_EVENT_COLUMNS

FEED = "feed"
MESSENGER = "messenger"
SOURCES = (FEED, MESSENGER)
UNKNOWN = "unknown"


def union_events(
    feed: DataFrame | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Union feed and message events into the schema `(source, user_id, action, receiver_id, time)`.

    Either input may be omitted. `arrived_at` and `event_day` are kept if every input has them.
    """
    dfs = []
    if feed is not None:
        dfs.append(
            feed.withColumns(
                {"source": lit(FEED), "receiver_id": lit(None).cast("bigint")}
            )
        )
    if messages is not None:
        dfs.append(
            messages.withColumns(
                {"source": lit(MESSENGER), "action": lit(None).cast("string")}
            )
        )
    if not dfs:
        raise ValueError("pass feed events, message events or both")
    optional_columns = [
        name for name in OPTIONAL_EVENT_COLUMNS if all(name in df.columns for df in dfs)
    ]
    columns = ["source", "user_id", "action", "receiver_id", "time", *optional_columns]
    return reduce(DataFrame.union, (df.select(columns) for df in dfs))


def aggregate_per_source(
    events: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate each source's events separately and union the results with a leading `source` column.

    The optimizer prunes the other table from each branch, so nothing is read twice. Each scan is then compiled together
    with its aggregation, and no string is hashed per event, which saves about a third compared to grouping by `source`.
    """
    aggregated = {
        source: aggregate_fn(events.where(col("source") == source))
        for source in SOURCES
    }
    return reduce(
        DataFrame.union,
        (
            df.select(lit(source).alias("source"), "*")
            for source, df in aggregated.items()
        ),
    )


def filter_to_period(events: DataFrame, period: Period) -> DataFrame:
    """Filter events to a period, with partition pruning if the table is partitioned by `event_day`."""
    filtered = events.where(period.holds("time"))
    if EVENT_DAY not in events.columns:
        return filtered
    last_day = (as_utc(period.end) - MICROSECOND).date()
    filtered = filtered.where(col(EVENT_DAY) <= last_day)
    return (
        filtered
        if period.start is None
        else filtered.where(col(EVENT_DAY) >= as_utc(period.start).date())
    )


def get_time_span(df: DataFrame, time_col: str) -> Period:
    """Return the shortest period covering all values of a timestamp column, or an empty period if there are none."""
    min_micros, max_micros = df.select(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return Period(EPOCH, EPOCH)
    return Period(
        EPOCH + min_micros * MICROSECOND, EPOCH + (max_micros + 1) * MICROSECOND
    )


def filter_valid_time(events: DataFrame) -> DataFrame:
    """Drop events with a null `time`."""
    return events.where("time IS NOT NULL")


def filter_valid_time_and_user(events: DataFrame) -> DataFrame:
    """Drop events with a null `time` or `user_id`."""
    return events.where("time IS NOT NULL AND user_id IS NOT NULL")


def with_segments(
    df: DataFrame, users: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Left join `dimensions` from the users table. Null values and null or unmatched users get 'unknown'.

    The users table grows with the audience, so this may be a shuffle join. To avoid skew, pass rows that are already
    aggregated per user and period: each user then contributes at most one row per period, however active they are.
    """
    joined = df.join(users.select("user_id", *dimensions), "user_id", "left")
    return joined.fillna(UNKNOWN, list(dimensions))
