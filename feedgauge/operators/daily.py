"""Metrics per day and per calendar period, for reports and dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lag,
    lit,
    struct,
    trunc,
    unix_date,
    weekday,
    when,
)

from feedgauge.functions.numbers import relative_change
from feedgauge.functions.periods import (
    HOUR,
    DatetimeLike,
    day_start,
    floor_timestamp,
    to_utc_date,
    week_start,
    last_complete_days,
)
from feedgauge.operators.events import (
    filter_valid_time,
    with_segments,
    filter_to_period,
)
from feedgauge.operators.measures import (
    FEED_DAILY_SPEC,
    MESSENGER_DAILY_SPEC,
    daily_ctr,
    aggregate_metrics,
    sums,
    users_ratio,
)

FEED_METRICS = ("dau", "views", "likes", "ctr")
MESSENGER_METRICS = ("messages_sent", "message_senders", "message_receivers")
ALL = "all"


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """Return `(day, dau, views, likes, ctr)` for every day with events."""
    return aggregate_metrics(
        feed, FEED_DAILY_SPEC, to_utc_date("time").alias("day")
    ).withColumn("ctr", daily_ctr())


def daily_feed_metrics_by_segment(
    feed: DataFrame, users: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return `dau`, `views` and `likes` grouped by day and the given `dimensions` of the users table."""
    user_days = (
        filter_valid_time(feed)
        .groupBy("user_id", to_utc_date("time").alias("day"))
        .agg(*FEED_DAILY_SPEC.row_counts())
    )
    return (
        with_segments(user_days, users, dimensions)
        .groupBy("day", *dimensions)
        .agg(*FEED_DAILY_SPEC.over_users())
    )


def daily_messenger_metrics(messages: DataFrame) -> DataFrame:
    """Return `(day, messages_sent, message_senders, message_receivers)` for every day with messages."""
    return aggregate_metrics(
        messages, MESSENGER_DAILY_SPEC, to_utc_date("time").alias("day")
    ).select("day", *MESSENGER_METRICS)


def feed_daily_metrics(
    feed: DataFrame, as_of: DatetimeLike, days: int = 7
) -> DataFrame:
    """Return active users, views, likes and click-through rate for the last `days` complete days, oldest first."""
    return _format_daily_metrics(
        daily_feed_metrics(filter_to_period(feed, last_complete_days(as_of, days))),
        *FEED_METRICS,
    )


def messenger_daily_metrics(
    messages: DataFrame, as_of: DatetimeLike, days: int = 7
) -> DataFrame:
    """Return message, sender and recipient counts for the last `days` complete days, oldest first."""
    return _format_daily_metrics(
        daily_messenger_metrics(
            filter_to_period(messages, last_complete_days(as_of, days))
        ),
        *MESSENGER_METRICS,
    )


def audience_ratio(
    feed: DataFrame, messages: DataFrame, as_of: DatetimeLike, days: int = 7
) -> DataFrame:
    """Return the daily ratio of feed users to message senders for recent complete days with events in both services."""
    period = last_complete_days(as_of, days)
    joined = daily_feed_metrics(filter_to_period(feed, period)).join(
        daily_messenger_metrics(filter_to_period(messages, period)), "day"
    )
    return _format_daily_metrics(
        joined, users_ratio("dau", "message_senders").alias("users_ratio")
    )


def app_daily_overview(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Join the daily metrics of both services and add the week-over-week change in DAU and message senders."""
    joined = daily_feed_metrics(feed).join(
        daily_messenger_metrics(messages), "day", "full"
    )
    previous_week_window = (
        Window.partitionBy(weekday("day"))
        .orderBy(unix_date("day"))
        .rangeBetween(-7, -7)
    )
    return joined.fillna(0, [*FEED_DAILY_SPEC.names, *MESSENGER_METRICS]).withColumns(
        {
            "dau_change": relative_change(
                "dau", F.max("dau").over(previous_week_window)
            ),
            "senders_change": relative_change(
                "message_senders", F.max("message_senders").over(previous_week_window)
            ),
        }
    )


def feed_metrics_by_grain(feed: DataFrame) -> DataFrame:
    """Compute exact feed metrics per hour, day, week and month in a single scan.

    Distinct user counts are not additive across periods, but counts of users first seen in a period are. Events are
    therefore aggregated to one row per user and hour, and one ordered pass flags each user's first hour in every
    period. This needs a sort but no user-by-period table; the remaining steps work on hourly totals.
    """
    user_hours = (
        filter_valid_time(feed)
        .groupBy("user_id", floor_timestamp("time", HOUR).alias("hour"))
        .agg(*FEED_DAILY_SPEC.row_counts())
    )
    period_starts = _period_start_columns("hour")
    previous_starts = _period_start_columns("former_hour")
    first_seen_counts = (
        count(when(~start.eqNullSafe(previous_starts[grain]), col("user_id"))).alias(
            f"new_in_{grain}"
        )
        for grain, start in period_starts.items()
    )
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            col(f"new_in_{grain}").alias("newcomers"),
        )
        for grain, start in period_starts.items()
    )
    return (
        user_hours.withColumn(
            "former_hour",
            lag("hour").over(Window.partitionBy("user_id").orderBy("hour")),
        )
        .groupBy("hour")
        .agg(*first_seen_counts, *sums(*FEED_DAILY_SPEC.counts))
        .select(inline(array(*period_structs)), *FEED_DAILY_SPEC.counts)
        .groupBy("grain", "period_start")
        .agg(F.sum("newcomers").alias("active_users"), *sums(*FEED_DAILY_SPEC.counts))
        .withColumn("ctr", daily_ctr())
    )


def feed_metrics_by_segment(
    feed: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str] = ("platform", "country", "origin"),
) -> DataFrame:
    """Cube daily feed metrics over `dimensions`. `sliced_by` lists the grouping set; rolled-up dimensions are 'all'.

    Each user belongs to exactly one segment at the finest grain, so even active users are additive across segments.
    Subtotals are therefore computed from the small per-segment table rather than from the raw events.
    """
    segment_metrics = daily_feed_metrics_by_segment(feed, users, dimensions)
    subtotals = (
        segment_metrics.cube("day", *dimensions)
        .agg(*sums(*FEED_DAILY_SPEC.names))
        .where("day IS NOT NULL")
    )
    sliced_by = concat_ws(
        ",", *(when(col(name).isNotNull(), name) for name in dimensions)
    )
    return subtotals.select(
        "day",
        when(sliced_by == "", "none").otherwise(sliced_by).alias("sliced_by"),
        *(coalesce(name, lit(ALL)).alias(name) for name in dimensions),
        *FEED_DAILY_SPEC.names,
        daily_ctr().alias("ctr"),
    )


def _format_daily_metrics(daily: DataFrame, *metrics: str | Column) -> DataFrame:
    return daily.orderBy("day").select(
        col("day").cast("string").alias("date"), *metrics
    )


def _period_start_columns(hour_col: str) -> dict[str, Column]:
    day = to_utc_date(hour_col)
    return {
        "hour": col(hour_col),
        "day": day_start(day),
        "week": day_start(week_start(day)),
        "month": day_start(trunc(day, "month")),
    }
