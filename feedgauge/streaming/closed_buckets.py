"""Append-only results, emitted once when their bucket closes and never updated.

Only events that arrive within their own bucket are counted, and a bucket closes when its source has such an event in a
later bucket. Each source runs as a separate query, so an idle messenger stream does not stall the feed's watermark.
Results are written to Spark's Parquet sink, which appends each batch exactly once.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, window
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.moments import Moments
from feedgauge.functions.periods import BUCKET, floor_timestamp, shift
from feedgauge.operators.anomalies import DEFAULT_BASELINE, DEFAULT_SIGMAS
from feedgauge.operators.events import SOURCES
from feedgauge.operators.measures import APP_BUCKET_SPEC, TRAFFIC_SPEC, MetricSpec
from feedgauge.operators.series import SERIES_KEY, alert_series
from feedgauge.streaming.runner import start, start_query_per_source
from feedgauge.streaming.sightings import to_interval_string

_OUTPUT_SCHEMAS = {
    "closed_buckets": "source string, bucket timestamp, events long, active_users long",
    "verdicts": "source string, metric string, bucket timestamp, value double, n long, mean double, is_anomaly boolean",
}

# The watermark lags the start of the latest bucket by one tick, which closes all earlier buckets but not that one.
_TICK = timedelta(seconds=1)


def start_closed_buckets(
    feed: DataFrame, messages: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start queries that append each source's event and active user counts when a bucket closes."""
    return _start_append_queries(
        partial(_aggregate_closed_buckets, measures=TRAFFIC_SPEC),
        feed,
        messages,
        output,
        "closed_buckets",
        every,
    )


def read_closed_buckets(spark: SparkSession, output: str) -> DataFrame:
    """Return `(source, bucket, events, active_users)` for the buckets closed so far."""
    return _read_output(spark, output, "closed_buckets")


def start_verdicts(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    every: str | None = None,
    sigmas: float = DEFAULT_SIGMAS,
    baseline: timedelta = DEFAULT_BASELINE,
) -> list[StreamingQuery]:
    """Start queries that append each metric's sigma test result when a bucket closes."""
    transform = partial(_compute_verdicts, sigmas=sigmas, baseline=baseline)
    return _start_append_queries(transform, feed, messages, output, "verdicts", every)


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Return `(source, metric, bucket, value, n, mean, is_anomaly)` for the buckets closed so far."""
    return _read_output(spark, output, "verdicts")


def _aggregate_closed_buckets(
    events: DataFrame, source: str, measures: MetricSpec
) -> DataFrame:
    """Aggregate by bucket and user, then by bucket, to count distinct users exactly without keeping a set in state."""
    return (
        events.withColumn("bucket", floor_timestamp("time"))
        .where(col("bucket") == floor_timestamp("arrived_at"))
        .withWatermark("bucket", to_interval_string(_TICK))
        .groupBy("bucket", "user_id")
        .agg(*measures.row_counts())
        .groupBy("bucket")
        .agg(*measures.over_users())
        .withColumn("source", lit(source))
    )


def _compute_verdicts(
    events: DataFrame, source: str, sigmas: float, baseline: timedelta
) -> DataFrame:
    """Run the sigma test on each closed bucket, using the sliding window that ends with it as the baseline."""
    sliding_window = window(
        "bucket",
        to_interval_string(baseline),
        to_interval_string(BUCKET),
        startTime=to_interval_string(_TICK),
    )
    baselines = (
        alert_series(_aggregate_closed_buckets(events, source, APP_BUCKET_SPEC))
        .groupBy(sliding_window, *SERIES_KEY)
        .agg(
            F.max("bucket").alias("bucket"),
            max_by("value", "bucket").alias("value"),
            *Moments.summed("value").columns(),
        )
    )
    moments = Moments.stored()
    return baselines.where(shift("bucket", _TICK) == col("window.end")).select(
        *SERIES_KEY,
        "bucket",
        "value",
        "n",
        moments.mean.alias("mean"),
        moments.excludes("value", sigmas).alias("is_anomaly"),
    )


def _start_append_queries(
    transform: Callable[[DataFrame, str], DataFrame],
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    name: str,
    every: str | None,
) -> list[StreamingQuery]:
    def start_source_query(events: DataFrame, source: str) -> StreamingQuery:
        writer = (
            transform(events, source)
            .writeStream.format("parquet")
            .option("path", f"{output}/{name}/{source}")
        )
        return start(writer, output, f"{name}-{source}", every)

    return start_query_per_source(start_source_query, feed, messages)


def _read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    source_dfs = (
        spark.read.schema(_OUTPUT_SCHEMAS[name]).parquet(f"{output}/{name}/{source}")
        for source in SOURCES
    )
    return reduce(DataFrame.union, source_dfs)
