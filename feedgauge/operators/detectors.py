"""Detectors for cases the sigma test misses: outages, drops masked by daily seasonality and anomalies after a spike."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lag,
    lead,
    lit,
    percentile,
    unix_seconds,
)

from feedgauge.functions.moments import Moments
from feedgauge.functions.numbers import integer_divide
from feedgauge.functions.periods import (
    BUCKET,
    DatetimeLike,
    seconds,
    shift,
    slot_of_day,
    last_complete_days,
)
from feedgauge.operators.anomalies import DEFAULT_BASELINE, DEFAULT_SIGMAS
from feedgauge.operators.events import filter_to_period
from feedgauge.operators.series import (
    SERIES_KEY,
    count_by_bucket,
    count_series,
    fill_missing_buckets,
    count_by_segment,
)


def seasonal_anomalies(
    events: DataFrame,
    as_of: DatetimeLike,
    days: int = 28,
    baseline_days: int = 14,
    sigmas: float = DEFAULT_SIGMAS,
) -> DataFrame:
    """Compare each bucket in the last complete `days` with the same time of day over the preceding `baseline_days`.

    Missing buckets are filled with zero, and the current value is excluded from its own baseline.
    """
    lookback_period = last_complete_days(as_of, days + max(baseline_days, 7))
    series = count_series(
        fill_missing_buckets(
            count_by_bucket(filter_to_period(events, lookback_period)), lookback_period
        )
    )
    time_of_day_window = Window.partitionBy(*SERIES_KEY, slot_of_day("bucket")).orderBy(
        "bucket"
    )
    series_with_stats = series.select(
        "*",
        lag("value", 1).over(time_of_day_window).alias("day_ago"),
        lag("value", 7).over(time_of_day_window).alias("week_ago"),
        *Moments.over(
            "value", time_of_day_window.rowsBetween(-baseline_days, -1)
        ).columns(),
    )
    baseline = Moments.stored()
    return series_with_stats.where(
        last_complete_days(as_of, days).holds("bucket")
    ).select(
        *series.columns,
        "day_ago",
        "week_ago",
        baseline.mean.alias("mean"),
        baseline.std.alias("std"),
        baseline.excludes("value", sigmas).alias("is_anomaly"),
    )


def quartile_anomalies(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    iqr_factor: float = 3.0,
    baseline: timedelta = DEFAULT_BASELINE,
) -> DataFrame:
    """Flag buckets more than `iqr_factor` interquartile ranges outside the quartiles of their trailing baseline.

    A single spike inflates the standard deviation for a whole day, but barely affects the quartiles.
    """
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_seconds("bucket"))
        .rangeBetween(1 - seconds(baseline), 0)
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    lower = q1 - iqr_factor * (q3 - q1)
    upper = q3 + iqr_factor * (q3 - q1)
    is_outlier = (q1 < q3) & ~col("value").between(lower, upper)
    return series.select(
        "*",
        count("value").over(trailing_window).alias("n"),
        percentile("value", [0.25, 0.75]).over(trailing_window).alias("quartiles"),
    ).select(
        *series.columns,
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        lower.alias("lower"),
        upper.alias("upper"),
        coalesce(is_outlier, lit(False)).alias("is_anomaly"),
    )


def find_silent_periods(
    events: DataFrame, users: DataFrame, dimension: str = "platform"
) -> DataFrame:
    """Find gaps between non-empty buckets for each source, both overall and per value of `dimension`."""
    scopes = array(lit("total"), concat(lit(f"{dimension}:"), col(dimension)))
    active_buckets = count_by_segment(events, users, [dimension]).select(
        "source", explode(scopes).alias("scope"), "bucket"
    )
    gaps = active_buckets.distinct().select(
        "source",
        "scope",
        shift("bucket", BUCKET).alias("silent_from"),
        lead("bucket")
        .over(Window.partitionBy("source", "scope").orderBy("bucket"))
        .alias("silent_until"),
    )
    gap_seconds = unix_seconds("silent_until") - unix_seconds("silent_from")
    return gaps.withColumn(
        "buckets", integer_divide(gap_seconds, lit(seconds(BUCKET)))
    ).where("buckets > 0")
