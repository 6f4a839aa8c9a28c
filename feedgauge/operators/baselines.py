"""Baseline estimates over the full history of a series that are robust to incidents."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct, unix_date, when

from feedgauge.functions.moments import Moments
from feedgauge.functions.periods import HOUR, slot_of_day, to_utc_date
from feedgauge.operators.anomalies import DEFAULT_SIGMAS
from feedgauge.operators.daily import daily_feed_metrics_by_segment
from feedgauge.operators.measures import FEED_DAILY_SPEC
from feedgauge.operators.series import SERIES_KEY
from feedgauge.scratch import checkpoint

# Passes use the same partitioning and need no shuffle between them, so several are batched into one job.
_PASSES_PER_JOB = 4


def sigma_clipped_baseline(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Compute the mean and standard deviation per series and hour of day, sigma-clipping outliers until convergence.

    `rounds` is the number of passes that dropped at least one value from the group.
    """
    group_keys = [*keys, "hour_of_day"]
    values = series.where("value IS NOT NULL").select(
        *keys,
        slot_of_day("bucket", HOUR).alias("hour_of_day"),
        "value",
        lit(None).cast("long").alias("dropped_in"),
    )
    inlier_value = when(col("dropped_in").isNull(), col("value"))
    moment_cols = Moments.over(inlier_value, Window.partitionBy(*group_keys)).columns()
    moments = Moments.stored()
    is_outlier = moments.excludes(inlier_value, sigmas)
    for iteration in count(1):
        dropped_in = when(is_outlier, iteration).otherwise(col("dropped_in"))
        values = values.select("*", *moment_cols).select(
            *group_keys, "value", dropped_in.alias("dropped_in")
        )
        if iteration % _PASSES_PER_JOB == 0:
            values = checkpoint(values)
            if values.where(col("dropped_in") == iteration).isEmpty():
                break
    summary = values.groupBy(group_keys).agg(
        *Moments.summed(inlier_value).columns(),
        F.count("dropped_in").alias("dropped"),
        coalesce(F.max("dropped_in"), lit(0)).alias("rounds"),
    )
    return summary.select(
        *group_keys,
        moments.n.alias("kept"),
        "dropped",
        "rounds",
        moments.mean.alias("mean"),
        moments.std.alias("std"),
    )


def seasonal_decomposition(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, iterations: int = 10
) -> DataFrame:
    """Decompose each value into a daily level, a time-of-day effect and a residual using Tukey's median polish.

    Each iteration moves the median residual per day into the level, then the median per time of day into the effect.
    """
    effect_windows = {
        "day_level": Window.partitionBy(*keys, "day"),
        "slot_effect": Window.partitionBy(*keys, "slot"),
    }
    # Repartition by series once, so that both windows need only a sort, not a shuffle, in every iteration.
    components = series.repartition(*keys).withColumns(
        {
            "day": to_utc_date("bucket"),
            "slot": slot_of_day("bucket"),
            **dict.fromkeys(effect_windows, lit(0.0)),
            "residual": col("value").cast("double"),
        }
    )
    median = col("median")
    for _ in range(iterations):
        for effect, window in effect_windows.items():
            components = components.withColumn(
                "median", F.median("residual").over(window)
            ).withColumns(
                {effect: col(effect) + median, "residual": col("residual") - median}
            )
    return components.select(*series.columns, *effect_windows, "residual")


def detect_level_shifts(
    daily: DataFrame, keys: Sequence[str], max_splits: int = 4, min_days: int = 3
) -> DataFrame:
    """Split each integer-valued `(day, value)` series into constant-level intervals using binary segmentation.

    Each step applies the split that most reduces the sum of squared deviations from the interval means. Ties go to
    the earliest split, and splits with no gain are skipped.
    """
    intervals = daily.withColumn(
        "first_day", F.min("day").over(Window.partitionBy(*keys))
    )
    for _ in range(max_splits):
        intervals = _apply_best_split(intervals, keys, min_days)
    return intervals.groupBy(*keys, "first_day").agg(
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        avg("value").alias("level"),
    )


def metric_level_shifts(
    feed: DataFrame, users: DataFrame, dimension: str = "country"
) -> DataFrame:
    """Detect persistent level shifts in each segment's daily feed metrics, which a 24-hour baseline would absorb."""
    daily = daily_feed_metrics_by_segment(feed, users, [dimension])
    return detect_level_shifts(
        daily.unpivot([dimension, "day"], FEED_DAILY_SPEC.names, "metric", "value"),
        [dimension, "metric"],
    )


def _apply_best_split(
    intervals: DataFrame, keys: Sequence[str], min_days: int
) -> DataFrame:
    interval_window = Window.partitionBy(*keys, "first_day")
    preceding_window = interval_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n = F.count("*").over(interval_window)
    n_left = F.count("*").over(preceding_window)
    imbalance = (
        F.sum("value").over(preceding_window) * n
        - F.sum("value").over(interval_window) * n_left
    ).cast("decimal(19,0)")
    is_valid_split = (n_left >= min_days) & (n - n_left >= min_days) & (imbalance != 0)
    # The gain from splitting before a day is numerator / denominator. The integer and fractional parts are compared
    # separately, so that equal gains tie exactly.
    gains = intervals.withColumns(
        {
            "numerator": imbalance * imbalance,
            "denominator": when(is_valid_split, n * n_left * (n - n_left)),
        }
    )
    numerator = col("numerator")
    denominator = col("denominator")
    remainder = numerator % denominator
    candidate = struct(
        ((numerator - remainder) / denominator).alias("whole"),
        (remainder.cast("double") / denominator).alias("fraction"),
        (-unix_date("day")).alias("earliness"),
        "day",
        "first_day",
    )
    with_best_split = gains.withColumn(
        "cut",
        F.max(when(denominator.isNotNull(), candidate)).over(Window.partitionBy(*keys)),
    )
    is_after_split = (col("first_day") == col("cut.first_day")) & (
        col("day") >= col("cut.day")
    )
    first_day = when(is_after_split, col("cut.day")).otherwise(col("first_day"))
    return with_best_split.select(*keys, "day", "value", first_day.alias("first_day"))
