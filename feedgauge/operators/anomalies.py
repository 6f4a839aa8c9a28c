"""Sigma-test anomaly detection: flag values more than three standard deviations from their baseline mean.

The baseline is the series' non-null values in the 24 hours ending with the tested bucket, including the tested
value. This bounds the z-score by (n - 1) / sqrt(n), so nothing is flagged with ten or fewer values. Null values and
zero-variance baselines are never flagged.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    lit,
    max_by,
    sort_array,
    unix_seconds,
    when,
)

from feedgauge.functions.moments import Moments
from feedgauge.functions.numbers import deviation_pct
from feedgauge.functions.periods import (
    BUCKET,
    DAY,
    HOUR,
    DatetimeLike,
    closed_buckets,
    seconds,
    shift,
    bucket_starts_before,
)
from feedgauge.operators.events import filter_to_period
from feedgauge.operators.series import (
    SERIES_KEY,
    alert_series,
    count_by_bucket,
    count_series,
    count_by_segment,
)

DEFAULT_SIGMAS = 3.0
DEFAULT_BASELINE = DAY

# A check evaluates one series at one `slot`, the end time of its baseline window.
CHECK_KEY = ("slot", *SERIES_KEY)


def build_recent_series(
    events: DataFrame,
    as_of: DatetimeLike,
    baseline: timedelta = DEFAULT_BASELINE,
    bucket_width: timedelta = BUCKET,
) -> DataFrame:
    """Build the alert series for a run at `as_of` from the closed buckets in its baseline window."""
    return alert_series(
        count_by_bucket(
            filter_to_period(events, closed_buckets(as_of, baseline, bucket_width)),
            bucket_width,
        )
    )


def evaluate_latest_points(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Test the latest value of each series against the whole series and return the result with baseline statistics."""
    latest = series.groupBy(*keys).agg(
        F.max("bucket").alias("bucket"),
        max_by("value", "bucket").alias("value"),
        *Moments.summed("value").columns(),
    )
    baseline = Moments.stored()
    return latest.select(
        *keys,
        "bucket",
        "value",
        *_baseline_stat_columns(baseline),
        (baseline.mean - sigmas * baseline.std).alias("lower"),
        (baseline.mean + sigmas * baseline.std).alias("upper"),
        deviation_pct("value", baseline.mean).alias("deviation_pct"),
        baseline.excludes("value", sigmas).alias("is_anomaly"),
    )


def current_anomalies(
    events: DataFrame,
    as_of: DatetimeLike,
    sigmas: float = DEFAULT_SIGMAS,
    baseline: timedelta = DEFAULT_BASELINE,
    bucket_width: timedelta = BUCKET,
) -> DataFrame:
    """Return the sigma test results for a single alert run.

    After an outage, the latest non-empty bucket is out of date. It is still tested, but flagged with `is_stale`.
    """
    results = evaluate_latest_points(
        build_recent_series(events, as_of, baseline, bucket_width), sigmas=sigmas
    )
    return results.withColumn(
        "is_stale",
        shift("bucket", bucket_width)
        < lit(closed_buckets(as_of, baseline, bucket_width).end),
    )


def filter_anomalous_series(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Return all points of each series whose latest value is an anomaly, for use in alert charts."""
    series_window = Window.partitionBy(*keys)
    scored = series.select(
        "*",
        max_by("value", "bucket").over(series_window).alias("newest"),
        *Moments.over("value", series_window).columns(),
    )
    return scored.where(Moments.stored().excludes("newest", sigmas)).select(
        series.columns
    )


def find_anomalous_series_at_slots(
    slots: DataFrame,
    add_counts: Callable[[DataFrame], DataFrame],
    sigmas: float,
    baseline: timedelta,
) -> DataFrame:
    """Batch version of `filter_anomalous_series` for many `(source, slot)` checks.

    A check whose last bucket is empty does not fire. `add_counts` adds bucket counts to rows with `source`, `slot`
    and `bucket` columns. It is called twice: on all checks to evaluate them, then on the few that fired to fetch
    their points.
    """

    def build_series(checks: DataFrame) -> DataFrame:
        return alert_series(
            add_counts(
                checks.withColumn(
                    "bucket", explode(bucket_starts_before("slot", baseline))
                )
            )
        )

    results = evaluate_latest_points(build_series(slots), CHECK_KEY, sigmas)
    fired_checks = results.where(
        col("is_anomaly") & (shift("bucket", BUCKET) == col("slot"))
    )
    return (
        build_series(fired_checks.selectExpr("source", "slot", "metric AS fired"))
        .where("metric = fired")
        .drop("fired")
    )


def rolling_anomalies(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    sigmas: float = DEFAULT_SIGMAS,
    baseline: timedelta = DEFAULT_BASELINE,
) -> DataFrame:
    """Test every bucket against its trailing baseline, as if the alert job had run after each one.

    The baseline is a time range rather than a row count, so empty buckets reduce its sample size. Its sums are the
    difference of two running sums, which costs the same for any baseline length; a sliding frame would be
    re-aggregated for every row.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(unix_seconds("bucket"))
    cumulative_window = ordered_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = ordered_window.rangeBetween(
        Window.unboundedPreceding, -seconds(baseline)
    )

    def trailing_sum(term: Column) -> Column:
        return F.sum(term).over(cumulative_window) - coalesce(
            F.sum(term).over(expired_window), lit(0)
        )

    series_with_moments = series.select(
        "*", *Moments.summed("value", trailing_sum).columns()
    )
    moments = Moments.stored()
    return series_with_moments.select(
        *series.columns,
        *_baseline_stat_columns(moments),
        moments.excludes("value", sigmas).alias("is_anomaly"),
    )


def with_variable_baselines(series: DataFrame) -> DataFrame:
    """Add each point's trailing `Moments`, taking the baseline length from the `baseline_hours` column.

    Window frame bounds cannot depend on a column. Instead, each point is added to a running sum at its own timestamp
    and subtracted one baseline later.
    """
    deltas = series.withColumn("sign", explode(lit([1, -1])))
    offset_seconds = when(
        col("sign") == -1, col("baseline_hours").cast("long") * seconds(HOUR)
    ).otherwise(0)
    cumulative_window = (
        Window.partitionBy(*SERIES_KEY, "baseline_hours")
        .orderBy(unix_seconds("bucket") + offset_seconds)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    moments = Moments.summed(
        "value", lambda term: F.sum(term * col("sign")).over(cumulative_window)
    )
    return deltas.select("*", *moments.columns()).where("sign = 1").drop("sign")


def segment_anomalies(
    events: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str] = ("platform", "country", "city"),
    sigmas: float = DEFAULT_SIGMAS,
    baseline: timedelta = DEFAULT_BASELINE,
) -> DataFrame:
    """Return anomalies in the per-segment count series, which may not be visible in the totals."""
    series = count_series(count_by_segment(events, users, dimensions))
    scored = rolling_anomalies(series, (*dimensions, *SERIES_KEY), sigmas, baseline)
    return scored.where("is_anomaly").drop("is_anomaly")


def alert_episodes(scored: DataFrame, bucket_width: timedelta = BUCKET) -> DataFrame:
    """Merge each source's consecutive anomalous buckets from `rolling_anomalies`, so an incident is reported once."""
    # Gaps and islands: across consecutive buckets, time and rank advance together, so their difference is the episode id.
    rank = (
        dense_rank().over(Window.partitionBy("source").orderBy("bucket")).cast("long")
    )
    return (
        scored.where("is_anomaly")
        .withColumn("episode", unix_seconds("bucket") - rank * seconds(bucket_width))
        .groupBy("source", "episode")
        .agg(
            F.min("bucket").alias("started_at"),
            shift(F.max("bucket"), bucket_width).alias("ended_at"),
            count("*").alias("alerts"),
            array_join(sort_array(collect_set("metric")), ",").alias("metrics"),
        )
        .drop("episode")
    )


def _baseline_stat_columns(baseline: Moments) -> list[Column]:
    return [
        baseline.n.alias("n"),
        baseline.mean.alias("mean"),
        baseline.std.alias("std"),
    ]
