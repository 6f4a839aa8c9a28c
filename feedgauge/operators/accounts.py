"""Account-level outliers that skew aggregates: top accounts, activity anomalies and unusual click-through rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from feedgauge.functions.moments import Moments
from feedgauge.functions.numbers import safe_divide, integer_divide
from feedgauge.functions.periods import to_utc_date, week_start
from feedgauge.operators.anomalies import DEFAULT_SIGMAS
from feedgauge.operators.events import filter_valid_time_and_user, aggregate_per_source
from feedgauge.operators.measures import FEED_DAILY_SPEC


def top_accounts(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most active accounts per source and day, with their traffic share. Ties go to the smaller id.

    Totals are computed outside the ranking window, so Spark can keep only each task's top rows before shuffling by
    day. Computing them in the same window would send all of a day's users to a single task.
    """
    user_days = _count_events_per_user_day(events)
    rank_window = Window.partitionBy("source", "day").orderBy(desc("events"), "user_id")
    top_users = user_days.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    totals = user_days.groupBy("source", "day").agg(F.sum("events").alias("total"))
    return top_users.join(totals, ["source", "day"]).select(
        "source",
        "day",
        col("place").cast("long"),
        "user_id",
        "events",
        safe_divide("events", "total").alias("share"),
    )


def user_activity_anomalies(
    events: DataFrame, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Apply the sigma test to each account's event counts per active day, to find spammers and broken clients."""
    account_window = Window.partitionBy("user_id", "source")
    user_days = _count_events_per_user_day(events).select(
        "*",
        F.max("events").over(account_window).alias("peak"),
        *Moments.over("events", account_window).columns()
    )
    moments = Moments.stored()
    return (
        user_days.groupBy("user_id", "source", "peak", *moments.columns())
        .agg(
            F.min(when(col("events") == col("peak"), col("day"))).alias("peak_day"),
            count_if(moments.excludes("events", sigmas)).alias("anomalous_days"),
        )
        .select(
            "source",
            "user_id",
            moments.n.alias("active_days"),
            moments.mean.alias("mean"),
            moments.std.alias("std"),
            "peak",
            "peak_day",
            "anomalous_days",
        )
    )


def user_ctr_histogram(feed: DataFrame, bins: int = 10) -> DataFrame:
    """Return a weekly histogram of per-user click-through rates. The last bin also includes rates of 1 or more."""
    user_weeks = (
        filter_valid_time_and_user(feed)
        .groupBy(week_start(to_utc_date("time")).alias("week"), "user_id")
        .agg(*FEED_DAILY_SPEC.row_counts())
    )
    user_bin = least(integer_divide(col("likes") * bins, "views") + 1, lit(bins))
    non_empty_bins = (
        user_weeks.where("views > 0")
        .groupBy("week", user_bin.alias("own_bin"))
        .agg(*FEED_DAILY_SPEC.over_users())
    )
    in_bin = (col("own_bin") == col("bin")).cast("long")
    return (
        non_empty_bins.withColumn(
            "bin", explode(sequence(lit(1), lit(bins).cast("long")))
        )
        .groupBy("week", "bin")
        .agg(*(F.sum(in_bin * col(name)).alias(name) for name in FEED_DAILY_SPEC.names))
        .withColumnRenamed("dau", "users")
    )


def _count_events_per_user_day(events: DataFrame) -> DataFrame:
    day = to_utc_date("time").alias("day")
    return aggregate_per_source(
        filter_valid_time_and_user(events),
        lambda df: df.groupBy(day, "user_id").agg(count("*").alias("events")),
    )
