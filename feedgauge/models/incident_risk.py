"""Train a classifier on labelled incidents to predict which buckets should trigger an alert."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    percentile,
    sqrt,
    when,
)

from feedgauge.functions.periods import BUCKET, DAY, WEEK, Period, slot_of_day
from feedgauge.models.logistic import fit_logistic_regression
from feedgauge.operators.events import filter_to_period
from feedgauge.operators.incidents import with_incident_flag
from feedgauge.operators.series import count_by_bucket, fill_missing_buckets
from feedgauge.scratch import checkpoint

_COUNT_COLUMNS = ("active_users", "volume", "likes")
_BASELINE_DAYS = 14
_WARM_UP_DAYS = 2
_RECENT_BUCKETS = 3
_L2_PENALTY = 0.01


def incident_classifier(
    events: DataFrame,
    labels: DataFrame,
    scoring_period: Period,
    lookback: timedelta = 8 * WEEK,
) -> DataFrame:
    """Return `(source, bucket, is_incident, score)` per bucket of `scoring_period`, training on the prior `lookback`.

    The features measure each count's deviation from the same time of day over the previous two weeks, both for the
    current bucket and over the last few. They use no future data, so a score could be computed as its bucket closes.
    """
    period = Period(scoring_period.start - lookback, scoring_period.end)
    deviations_df = _with_baseline_deviations(
        fill_missing_buckets(count_by_bucket(filter_to_period(events, period)), period)
    )
    features = _build_features()
    examples_df = checkpoint(
        with_incident_flag(
            deviations_df.withColumns(features).select(
                "source", "bucket", "is_warm", *features
            ),
            labels,
        )
    )
    in_scoring_period = scoring_period.holds("bucket")
    score = fit_logistic_regression(
        examples_df.where(col("is_warm") & ~in_scoring_period),
        list(features),
        "is_incident",
        _L2_PENALTY,
    )
    return examples_df.where(in_scoring_period).select(
        "source", "bucket", "is_incident", score.alias("score")
    )


def _with_baseline_deviations(counts_df: DataFrame) -> DataFrame:
    """Replace each count with its deviation from the baseline, on a variance-stabilizing square-root scale."""
    source_window = Window.partitionBy("source").orderBy("bucket")
    baseline_window = (
        Window.partitionBy("source", slot_of_day("bucket"))
        .orderBy("bucket")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    # The baselines of neighbouring buckets come from earlier days, so the centred window leaks no future data.
    smoothing_window = source_window.rowsBetween(-2, 2)
    trailing_day_window = source_window.rowsBetween(-(DAY // BUCKET), -1)
    has_begun = col("has_begun")

    def compute_baseline(name: str) -> Column:
        return coalesce(
            percentile(when(has_begun, col(name)), 0.5).over(baseline_window), lit(0)
        )

    def detrend(name: str) -> Column:
        return col(name) - coalesce(
            percentile(name, 0.5).over(trailing_day_window), lit(0)
        )

    return (
        counts_df.withColumn("volume", col("views") + col("messages_sent"))
        .withColumn("has_begun", F.max("active_users").over(source_window) > 0)
        .withColumns({name: sqrt(col(name) + 3 / 8) for name in _COUNT_COLUMNS})
        .withColumns(
            {f"usual_{name}": compute_baseline(name) for name in _COUNT_COLUMNS}
        )
        .withColumn(
            "is_warm", count_if(has_begun).over(baseline_window) >= _WARM_UP_DAYS
        )
        .withColumns(
            {
                name: col(name) - avg(f"usual_{name}").over(smoothing_window)
                for name in _COUNT_COLUMNS
            }
        )
        .withColumns({name: detrend(name) for name in _COUNT_COLUMNS})
    )


def _build_features() -> dict[str, Column]:
    """Build separate rise and drop features, log-scaled so that one extreme spike does not dominate the weights."""
    recent_window = (
        Window.partitionBy("source")
        .orderBy("bucket")
        .rowsBetween(1 - _RECENT_BUCKETS, 0)
    )
    return {
        f"{name}_{span}_{direction}": log1p(
            F.pow(greatest(sign * deviation, lit(0.0)), 2)
        )
        for name in _COUNT_COLUMNS
        for span, deviation in (
            ("now", col(name)),
            ("recent", avg(name).over(recent_window)),
        )
        for direction, sign in (("rise", 1), ("drop", -1))
    }
