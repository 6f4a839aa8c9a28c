"""Metrics per 15-minute bucket, in wide format or the long `(source, metric, bucket, value)` format used by detectors.

This aggregation bounds the data volume: a series has at most one row per time bucket, regardless of the number of
events. Empty buckets have no row unless `fill_missing_buckets` adds one.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from feedgauge.functions.periods import (
    BUCKET,
    DAY,
    DatetimeLike,
    Period,
    closed_buckets,
    day_start,
    floor_timestamp,
    seconds,
)
from feedgauge.operators.events import (
    FEED,
    MESSENGER,
    SOURCES,
    aggregate_per_source,
    filter_valid_time,
    with_segments,
    filter_to_period,
)
from feedgauge.operators.measures import (
    APP_BUCKET_SPEC,
    FEED_BUCKET_SPEC,
    MESSENGER_BUCKET_SPEC,
    bucket_ctr,
    aggregate_metrics,
)

SERIES_KEY = ("source", "metric")
COUNT_METRICS = {
    FEED: ("active_users", "views", "likes"),
    MESSENGER: ("active_users", "messages_sent"),
}
ALERT_METRICS = {**COUNT_METRICS, FEED: (*COUNT_METRICS[FEED], "ctr")}


def feed_bucket_metrics(
    feed: DataFrame,
    as_of: DatetimeLike,
    lookback: timedelta = DAY,
    bucket_width: timedelta = BUCKET,
) -> DataFrame:
    """Return `(bucket, active_users, likes, views, ctr)` for the closed buckets within `lookback`, oldest first."""
    recent_events = filter_to_period(
        feed, closed_buckets(as_of, lookback, bucket_width)
    )
    return (
        aggregate_metrics(recent_events, FEED_BUCKET_SPEC, _bucket_column(bucket_width))
        .withColumn("ctr", bucket_ctr())
        .orderBy("bucket")
    )


def messenger_bucket_metrics(
    messages: DataFrame,
    as_of: DatetimeLike,
    lookback: timedelta = DAY,
    bucket_width: timedelta = BUCKET,
) -> DataFrame:
    """Return `(bucket, active_users, messages_sent)` for the closed buckets within `lookback`, oldest first."""
    recent_events = filter_to_period(
        messages, closed_buckets(as_of, lookback, bucket_width)
    )
    return aggregate_metrics(
        recent_events, MESSENGER_BUCKET_SPEC, _bucket_column(bucket_width)
    ).orderBy("bucket")


def count_by_bucket(events: DataFrame, bucket_width: timedelta = BUCKET) -> DataFrame:
    """Return `(source, bucket, active_users, likes, views, messages_sent)` for every non-empty bucket."""
    return aggregate_per_source(
        events,
        lambda df: aggregate_metrics(df, APP_BUCKET_SPEC, _bucket_column(bucket_width)),
    )


def count_by_user_bucket(
    events: DataFrame, bucket_width: timedelta = BUCKET
) -> DataFrame:
    """Count likes, views and messages per source, bucket and user."""
    return aggregate_per_source(
        filter_valid_time(events),
        lambda df: df.groupBy(_bucket_column(bucket_width), "user_id").agg(
            *APP_BUCKET_SPEC.row_counts()
        ),
    )


def count_by_segment(
    events: DataFrame, users: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the `count_by_bucket` metrics for each combination of `dimensions` from the users table."""
    segmented_counts = with_segments(count_by_user_bucket(events), users, dimensions)
    return segmented_counts.groupBy(*dimensions, "source", "bucket").agg(
        *APP_BUCKET_SPEC.over_users()
    )


def fill_missing_buckets(counts: DataFrame, period: Period) -> DataFrame:
    """Return exactly the buckets in `period` for both sources, zero-filling those missing from `counts`."""
    bucket_starts = counts.sparkSession.range(
        int(period.start.timestamp()), int(period.end.timestamp()), seconds(BUCKET)
    )
    return _filled(counts, bucket_starts)


def fill_missing_buckets_for_days(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Like `fill_missing_buckets`, but for the dates in a `day` column, which may have duplicates and large gaps."""
    midnight = unix_seconds(day_start("day"))
    bucket_starts = sequence(
        midnight, midnight + seconds(DAY - BUCKET), lit(seconds(BUCKET))
    )
    return _filled(
        counts, days.select("day").distinct().select(explode(bucket_starts).alias("id"))
    )


def count_series(counts: DataFrame) -> DataFrame:
    """Unpivot wide counts into the five integer-valued count series. Other columns are passed through."""
    return _unpivot_metrics(counts, APP_BUCKET_SPEC.names, COUNT_METRICS)


def alert_series(counts: DataFrame) -> DataFrame:
    """Unpivot wide counts into the six alert series: the counts and the feed's click-through rate, as doubles."""
    return _unpivot_metrics(
        counts.withColumn("ctr", bucket_ctr()),
        [*APP_BUCKET_SPEC.names, "ctr"],
        ALERT_METRICS,
    )


def is_known_series(metrics_by_source: Mapping[str, Sequence[str]]) -> Column:
    """Return a predicate that checks whether a row's `source` and `metric` are listed in `metrics_by_source`."""
    conditions = (
        (col("source") == source) & col("metric").isin(*names)
        for source, names in metrics_by_source.items()
    )
    return reduce(or_, conditions)


def _filled(counts: DataFrame, bucket_starts: DataFrame) -> DataFrame:
    time_spine = bucket_starts.select(
        explode(lit(list(SOURCES))).alias("source"),
        timestamp_seconds("id").alias("bucket"),
    )
    return time_spine.join(counts, ["source", "bucket"], "left").fillna(
        0, APP_BUCKET_SPEC.names
    )


def _bucket_column(bucket_width: timedelta) -> Column:
    return floor_timestamp("time", bucket_width).alias("bucket")


def _unpivot_metrics(
    wide_df: DataFrame,
    value_cols: list[str],
    metrics_by_source: Mapping[str, Sequence[str]],
) -> DataFrame:
    passthrough_cols = [
        name
        for name in wide_df.columns
        if name not in (*value_cols, "source", "bucket")
    ]
    long_df = wide_df.unpivot(
        [*passthrough_cols, "source", "bucket"], value_cols, "metric", "value"
    )
    return long_df.where(is_known_series(metrics_by_source)).select(
        *passthrough_cols, *SERIES_KEY, "bucket", "value"
    )
