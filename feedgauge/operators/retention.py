"""Cohort and retention analysis.

A user's cohort is their first active day across the full history. Scans therefore have no lower time bound:
filtering out old events would misclassify returning users as new.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from feedgauge.functions import bitsets
from feedgauge.functions.numbers import format_percent, safe_divide, integer_divide
from feedgauge.functions.periods import (
    DAY,
    DatetimeLike,
    before,
    floor_datetime,
    to_utc_date,
    week_start,
    last_complete_days,
)
from feedgauge.operators.events import (
    filter_valid_time_and_user,
    with_segments,
    filter_to_period,
)

DEFAULT_NUM_COHORTS = 15


def first_seen_day(feed: DataFrame) -> DataFrame:
    """Return each user's cohort date as `(user_id, start_day)`."""
    return (
        filter_valid_time_and_user(feed)
        .groupBy("user_id")
        .agg(to_utc_date(F.min("time")).alias("start_day"))
    )


def distinct_user_days(feed: DataFrame) -> DataFrame:
    """Return `(user_id, day, start_day, day_n)` for each day a user was active, as input to retention metrics.

    Rows are deduplicated first, so each window partition has at most one row per day, even for the most active user.
    """
    return (
        filter_valid_time_and_user(feed)
        .select("user_id", to_utc_date("time").alias("day"))
        .distinct()
        .withColumn("start_day", F.min("day").over(Window.partitionBy("user_id")))
        .withColumn("day_n", datediff("day", "start_day").cast("long"))
    )


def cohort_activity(
    feed: DataFrame, as_of: DatetimeLike, cohorts: int = DEFAULT_NUM_COHORTS
) -> DataFrame:
    """Return `(start_day, day, users)` for the last `cohorts` complete daily cohorts, including today's activity.

    Each user's history is aggregated into a bitset with one bit per recent day. Bit 0 covers all earlier days and is
    only used to exclude existing users. This needs a single shuffle by user, with one narrow row per user and task.
    """
    base_date = lit((last_complete_days(as_of, cohorts).start - DAY).date())
    today_index = cohorts + 1
    bit_index = greatest(datediff(to_utc_date("time"), base_date), lit(0))
    new_users = (
        filter_valid_time_and_user(filter_to_period(feed, before(as_of)))
        .groupBy("user_id")
        .agg(bitsets.collect(bit_index, today_index + 1).alias("active"))
        .where(~bitsets.contains("active", lit(0)))
    )
    return (
        new_users.groupBy("active")
        .count()
        .withColumn("bits", bitsets.bitset_to_array("active", today_index + 1))
        .select(
            "count", array_min("bits").alias("first_bit"), explode("bits").alias("bit")
        )
        .groupBy(
            date_add(base_date, "first_bit").alias("start_day"),
            date_add(base_date, "bit").alias("day"),
        )
        .agg(F.sum("count").alias("users"))
        .where(col("start_day") < date_add(base_date, today_index))
        .orderBy("start_day", "day")
    )


def compute_retention_rates(activity: DataFrame) -> DataFrame:
    """Compute `(start_day, day_n, cohort_size, retention)` from `(start_day, day, users)`."""
    day_n = datediff("day", "start_day").cast("long")
    cohort_size = F.max(when(day_n == 0, col("users"))).over(
        Window.partitionBy("start_day")
    )
    return activity.select(
        "start_day",
        day_n.alias("day_n"),
        cohort_size.alias("cohort_size"),
        safe_divide("users", cohort_size).alias("retention"),
    )


def retention_matrix(
    activity: DataFrame, max_offset: int = DEFAULT_NUM_COHORTS
) -> DataFrame:
    """Pivot retention to one row per cohort, with columns `day_0` to `day_<max_offset>`. Inactive days are null."""
    offsets = list(range(max_offset + 1))
    matrix = (
        compute_retention_rates(activity)
        .groupBy("start_day")
        .pivot("day_n", offsets)
        .agg(F.max("retention"))
    )
    return matrix.toDF("start_day", *(f"day_{offset}" for offset in offsets)).orderBy(
        "start_day"
    )


def retention_cells(activity: DataFrame, saturation_rate: float = 0.4) -> DataFrame:
    """Return heatmap cells with a percentage label and a shade from 0 to 1 that saturates at `saturation_rate`."""
    return compute_retention_rates(activity).select(
        "start_day",
        "day_n",
        "retention",
        format_percent("retention").alias("label"),
        least(col("retention") / saturation_rate, lit(1.0)).alias("shade"),
    )


def retention_curve(
    feed: DataFrame,
    users: DataFrame,
    as_of: DatetimeLike,
    dimension: str = "origin",
    max_offset: int = DEFAULT_NUM_COHORTS,
) -> DataFrame:
    """Compute day-n retention pooled over all cohorts, grouped by `dimension`.

    A user is `eligible` for an offset only once that day is complete, so recent cohorts do not bias the curve downward.
    """
    today = floor_datetime(as_of, DAY)
    user_days = distinct_user_days(filter_to_period(feed, before(today))).where(
        col("day_n") <= max_offset
    )
    cohort_counts = (
        with_segments(user_days, users, [dimension])
        .groupBy(dimension, "start_day", "day_n")
        .count()
    )
    # The day-0 count is the cohort size, which adds to the denominator of every offset the cohort has completed.
    is_day_zero = col("day_n") == 0
    max_eligible_offset = least(
        datediff(lit(today.date()), "start_day") - 1, lit(max_offset)
    )
    return (
        cohort_counts.withColumn(
            "offset",
            explode(
                sequence(
                    "day_n",
                    when(is_day_zero, max_eligible_offset).otherwise(col("day_n")),
                )
            ),
        )
        .groupBy(dimension, "offset")
        .agg(
            F.sum(when(is_day_zero, col("count"))).alias("eligible"),
            F.sum(when(col("day_n") == col("offset"), col("count")).otherwise(0)).alias(
                "retained"
            ),
        )
        .withColumnRenamed("offset", "day_n")
        .withColumn("retention", safe_divide("retained", "eligible"))
    )


def retention_decay_fit(
    feed: DataFrame,
    as_of: DatetimeLike,
    offsets: Sequence[int] = (1, 7, 30),
    min_points: int = 3,
) -> DataFrame:
    """Fit a power law to each cohort's retention over complete days, and evaluate it at `offsets`."""
    user_days = distinct_user_days(
        filter_to_period(feed, before(floor_datetime(as_of, DAY)))
    )
    retention_rates = compute_retention_rates(
        user_days.groupBy("start_day", "day").agg(count("*").alias("users"))
    )
    y, x = log("retention"), log("day_n")
    coefficients = (
        retention_rates.where("day_n > 0")
        .groupBy("start_day", "cohort_size")
        .agg(
            count("*").alias("points"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
        )
    )
    prediction_cols = (
        exp(col("intercept") + col("slope") * math.log(n)).alias(f"fit_day_{n}")
        for n in offsets
    )
    return coefficients.where(col("points") >= min_points).select(
        "start_day", "cohort_size", "points", *prediction_cols
    )


def weekly_retention(feed: DataFrame, as_of: DatetimeLike) -> DataFrame:
    """Compute the fraction of each weekly cohort active `week_n` weeks later, which is less noisy than daily retention.

    The incomplete week containing `as_of` is excluded, so retention at a cohort's last offset is not understated.
    """
    today = floor_datetime(as_of, DAY)
    complete_week_events = filter_valid_time_and_user(
        filter_to_period(feed, before(today - today.weekday() * DAY))
    )
    cohort_counts = (
        complete_week_events.select(
            "user_id", week_start(to_utc_date("time")).alias("week")
        )
        .distinct()
        .withColumn("start_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "start_week",
            integer_divide(datediff("week", "start_week"), lit(7)).alias("week_n"),
        )
        .agg(count("*").alias("users"))
    )
    return cohort_counts.withColumn(
        "retention",
        safe_divide("users", F.max("users").over(Window.partitionBy("start_week"))),
    )
