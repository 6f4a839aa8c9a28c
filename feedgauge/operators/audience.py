"""Audience overlap, engagement, churn and session metrics. Receiving a message does not count as activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from feedgauge.functions.numbers import safe_divide
from feedgauge.functions.periods import floor_timestamp, shift, to_utc_date, week_start
from feedgauge.operators.events import (
    FEED,
    MESSENGER,
    SOURCES,
    filter_valid_time_and_user,
    aggregate_per_source,
)
from feedgauge.operators.measures import APP_BUCKET_SPEC, sums

WHOLE_APP = "app"
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def audience_overlap(events: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both services."""
    in_feed = col(FEED)
    in_messenger = col(MESSENGER)
    return (
        _build_service_usage_flags(events)
        .groupBy("day")
        .agg(
            count_if(~in_messenger).alias("feed_only"),
            count_if(~in_feed).alias("messenger_only"),
            count_if(in_feed & in_messenger).alias("both_services"),
            count("*").alias("app_users"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU over trailing 1, 7 and 30-day windows, per service and for the whole app.

    Each user is counted through their most recent active day. Visits can therefore be pre-aggregated by day and gap
    to the next visit, and only that small table is exploded over the following days.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    sources = array(*(when(col(source), source) for source in SOURCES), lit(WHOLE_APP))
    visits = (
        _build_service_usage_flags(events)
        .select("user_id", "day", explode(sources).alias("source"))
        .dropna()
    )
    next_visit = lead("day").over(
        Window.partitionBy("user_id", "source").orderBy("day")
    )
    gap_counts = (
        visits.withColumn(
            "pause", least(datediff(next_visit, "day"), lit(max_window_days))
        )
        .groupBy("source", "day", "pause")
        .count()
    )
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("pause") - 1)))
        .groupBy("source", date_add("day", "age").alias("day"))
        .agg(
            *(
                F.sum(when(col("age") < window_days, col("count"))).alias(name)
                for name, window_days in ACTIVE_USER_WINDOWS.items()
            )
        )
        .where("dau > 0")
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def weekly_audience_flow(events: DataFrame) -> DataFrame:
    """Count each service's new, retained and returned users per week, and the users churned since the previous week."""
    week = week_start(to_utc_date("time")).alias("week")
    user_weeks = aggregate_per_source(
        filter_valid_time_and_user(events),
        lambda df: df.select("user_id", week).distinct(),
    )
    gap_days = datediff(
        "week",
        lag("week").over(Window.partitionBy("user_id", "source").orderBy("week")),
    )
    weekly_counts = (
        user_weeks.withColumn("away", gap_days)
        .groupBy("source", "week")
        .agg(
            count("*").alias("active_users"),
            count_if(col("away").isNull()).alias("new_users"),
            count_if(col("away") == 7).alias("retained_users"),
            count_if(col("away") > 7).alias("returned_users"),
        )
    )
    previous_week_window = (
        Window.partitionBy("source").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    previous_active_users = coalesce(
        F.max("active_users").over(previous_week_window), lit(0)
    )
    return weekly_counts.withColumn(
        "lost_users", previous_active_users - col("retained_users")
    )


def messenger_adoption(events: DataFrame) -> DataFrame:
    """Count each feed cohort's users by when they first sent a message: before joining, within a week, later or never."""
    first_days = (
        filter_valid_time_and_user(events)
        .groupBy("user_id")
        .agg(
            *(
                to_utc_date(F.min(when(col("source") == source, col("time")))).alias(
                    source
                )
                for source in SOURCES
            )
        )
    )
    delay = datediff(MESSENGER, FEED)
    return (
        first_days.where(col(FEED).isNotNull())
        .groupBy(col(FEED).alias("start_day"))
        .agg(
            count("*").alias("users"),
            count_if(delay < 0).alias("sent_before"),
            count_if(delay.between(0, 6)).alias("sent_in_week"),
            count_if(delay >= 7).alias("sent_later"),
            count_if(delay.isNull()).alias("never_sent"),
            avg(when(delay >= 0, delay)).alias("mean_delay_days"),
        )
    )


def app_sessions(
    events: DataFrame, session_timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events across both services, splitting on gaps longer than `session_timeout`.

    Events within one slot of that length always share a session, so they are pre-aggregated per slot before sorting.
    This limits skew: even an account with a third of all events contributes at most one row per slot.
    """
    user_slots = (
        filter_valid_time_and_user(events)
        .groupBy("user_id", floor_timestamp("time", session_timeout).alias("slot"))
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("events"),
            *APP_BUCKET_SPEC.row_counts(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        user_slots.withColumn(
            "after_pause",
            col("first") > shift(lag("last").over(user_window), session_timeout),
        )
        .withColumn("session", count_if("after_pause").over(cumulative_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *sums("events", "views", "likes", "messages_sent"),
        )
        .drop("session")
    )


def _build_service_usage_flags(events: DataFrame) -> DataFrame:
    """Return one row per user and active day, with a boolean column for each source."""
    return (
        filter_valid_time_and_user(events)
        .groupBy("user_id", to_utc_date("time").alias("day"))
        .agg(*(bool_or(col("source") == source).alias(source) for source in SOURCES))
    )
