"""Statistical significance testing for changes in click-through rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, expr, lit, sqrt

from feedgauge.functions.numbers import safe_divide
from feedgauge.functions.periods import to_utc_date
from feedgauge.operators.anomalies import DEFAULT_SIGMAS
from feedgauge.operators.events import filter_valid_time_and_user
from feedgauge.operators.measures import FEED_DAILY_SPEC, IS_LIKE, IS_VIEW
from feedgauge.scratch import checkpoint, prepare_lookup_table

# Prevents floating-point error from making a difference exactly at the threshold significant.
_TOLERANCE_FACTOR = 1 + 1e-12


def ctr_change_significance(
    feed: DataFrame, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Test the week-over-week change in each day's click-through rate, where both days have views.

    A user's actions are not independent, and many users are active on both days, so the standard error of the
    difference is clustered by user using the delta method. Each user has a linearized term for each day's rate, and the
    standard error is the root sum of squares of their differences. A change with zero error is never significant.
    """
    lagged_count_cols = {
        f"{name}_{lag_days}": (name, lag_days)
        for name in FEED_DAILY_SPEC.counts
        for lag_days in (0, 7)
    }
    user_counts = checkpoint(
        filter_valid_time_and_user(feed)
        .where(f"{IS_VIEW} OR {IS_LIKE}")
        .groupBy("user_id", to_utc_date("time").alias("day"))
        .agg(*FEED_DAILY_SPEC.row_counts())
        .withColumn("age", explode(lit([0, 7])))
        .groupBy("user_id", date_add("day", "age").alias("day"))
        .agg(
            *(
                expr(f"sum(if(age = {lag_days}, {name}, 0))").alias(alias)
                for alias, (name, lag_days) in lagged_count_cols.items()
            )
        )
    )
    total_cols = [f"all_{name}" for name in lagged_count_cols]
    daily_totals = user_counts.groupBy("day").agg(
        *(F.sum(name).cast("double").alias(f"all_{name}") for name in lagged_count_cols)
    )
    daily_totals = checkpoint(daily_totals.where("all_views_0 > 0 AND all_views_7 > 0"))
    ctr = safe_divide("all_likes_0", "all_views_0")
    ctr_week_ago = safe_divide("all_likes_7", "all_views_7")
    std_error = col("std_error")
    return (
        user_counts.join(prepare_lookup_table(daily_totals), "day")
        .groupBy("day", *total_cols)
        .agg(
            count("*").alias("users"),
            sqrt(
                F.sum(F.pow(_linearized_ctr_term(0) - _linearized_ctr_term(7), 2))
            ).alias("std_error"),
        )
        .select(
            "day",
            "users",
            ctr.alias("ctr"),
            ctr_week_ago.alias("ctr_week_ago"),
            (ctr - ctr_week_ago).alias("difference"),
            std_error,
            (
                (std_error > 0)
                & (F.abs(ctr - ctr_week_ago) > sigmas * std_error * _TOLERANCE_FACTOR)
            ).alias("is_significant"),
        )
    )


def _linearized_ctr_term(lag_days: int) -> Column:
    """Return a user's delta-method term, using whole numbers and one final division so equal terms cancel exactly."""
    total_likes = col(f"all_likes_{lag_days}")
    total_views = col(f"all_views_{lag_days}")
    return (
        col(f"likes_{lag_days}") * total_views - total_likes * col(f"views_{lag_days}")
    ) / (total_views * total_views)
