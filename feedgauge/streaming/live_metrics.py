"""Incrementally updated metric tables. They include the latest period, and late events update their own period."""

import weakref
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.periods import BUCKET, DAY, WEEK, to_utc_date
from feedgauge.operators.events import SOURCES, with_segments
from feedgauge.operators.measures import (
    FEED_BUCKET_SPEC,
    MESSENGER_BUCKET_SPEC,
    TRAFFIC_SPEC,
    bucket_ctr,
    users_ratio,
)
from feedgauge.sinks.metric_tables import MetricTable
from feedgauge.sinks.store import TableStore
from feedgauge.streaming.runner import start_delta_query, start_query_per_source
from feedgauge.streaming.sightings import (
    filter_within_lateness,
    compute_user_deltas,
    with_running_counts,
)

_BUCKET_KEY = {"bucket": "timestamp"}
_SEGMENT_KEY = {"platform": "string", "country": "string"}

FEED_METRICS_TABLE = MetricTable(
    "live_feed_metrics", _BUCKET_KEY, dict.fromkeys(FEED_BUCKET_SPEC.names, "bigint")
)
MESSENGER_METRICS_TABLE = MetricTable(
    "live_messenger_metrics",
    _BUCKET_KEY,
    dict.fromkeys(MESSENGER_BUCKET_SPEC.names, "bigint"),
)
SEGMENT_METRICS_TABLE = MetricTable(
    "live_segment_metrics", {**_SEGMENT_KEY, **_BUCKET_KEY}, FEED_METRICS_TABLE.values
)
AUDIENCE_TABLES = {
    source: MetricTable(
        f"live_{source}_audience",
        {"day": "date"},
        dict.fromkeys(TRAFFIC_SPEC.names, "bigint"),
    )
    for source in SOURCES
}


def start_feed_metrics(
    feed: DataFrame, output: str, every: str | None = None, lateness: timedelta = DAY
) -> StreamingQuery:
    """Start a query that maintains the 15-minute feed metrics."""
    updates = with_running_counts(
        filter_within_lateness(feed, lateness), BUCKET, lateness
    )
    return start_delta_query(
        updates,
        lambda batch: compute_user_deltas(batch, FEED_BUCKET_SPEC),
        FEED_METRICS_TABLE,
        output,
        every,
    )


def read_feed_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return `(bucket, active_users, likes, views, ctr)` as of the last completed batch."""
    return FEED_METRICS_TABLE.read(TableStore(spark, output)).withColumn(
        "ctr", bucket_ctr()
    )


def start_messenger_metrics(
    messages: DataFrame,
    output: str,
    every: str | None = None,
    lateness: timedelta = DAY,
) -> StreamingQuery:
    """Start a query that maintains the 15-minute messenger metrics."""
    updates = with_running_counts(
        filter_within_lateness(messages, lateness), BUCKET, lateness
    )
    return start_delta_query(
        updates,
        lambda batch: compute_user_deltas(batch, MESSENGER_BUCKET_SPEC),
        MESSENGER_METRICS_TABLE,
        output,
        every,
    )


def read_messenger_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return `(bucket, active_users, messages_sent)` as of the last completed batch."""
    return MESSENGER_METRICS_TABLE.read(TableStore(spark, output))


def start_segment_metrics(
    feed: DataFrame,
    users: DataFrame,
    output: str,
    every: str | None = None,
    lateness: timedelta = DAY,
) -> StreamingQuery:
    """Start a query that maintains the 15-minute feed metrics per platform and country.

    Events are aggregated per user before the join, so a high-volume user does not skew it. The user dimension is read,
    pruned, partitioned and sorted once, and stays cached for as long as the returned query is referenced.
    """
    user_dim = (
        users.select("user_id", *_SEGMENT_KEY)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )

    def compute_deltas(batch: DataFrame) -> DataFrame:
        return with_segments(
            compute_user_deltas(batch, FEED_BUCKET_SPEC), user_dim, list(_SEGMENT_KEY)
        )

    updates = with_running_counts(
        filter_within_lateness(feed, lateness), BUCKET, lateness
    )
    query = start_delta_query(
        updates, compute_deltas, SEGMENT_METRICS_TABLE, output, every
    )
    weakref.finalize(query, user_dim.unpersist).atexit = False
    return query


def read_segment_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return `(platform, country, bucket, active_users, likes, views, ctr)` as of the last completed batch."""
    return SEGMENT_METRICS_TABLE.read(TableStore(spark, output)).withColumn(
        "ctr", bucket_ctr()
    )


def start_audience_ratio(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    every: str | None = None,
    lateness: timedelta = WEEK,
) -> list[StreamingQuery]:
    """Start queries that maintain each service's daily active users, even if one stream runs ahead or goes idle."""

    def compute_deltas(batch: DataFrame) -> DataFrame:
        return compute_user_deltas(batch, TRAFFIC_SPEC).withColumn(
            "day", to_utc_date("bucket")
        )

    def start_source_query(events: DataFrame, source: str) -> StreamingQuery:
        updates = with_running_counts(
            filter_within_lateness(events, lateness), DAY, lateness
        )
        return start_delta_query(
            updates, compute_deltas, AUDIENCE_TABLES[source], output, every
        )

    return start_query_per_source(start_source_query, feed, messages)


def read_audience_ratio(spark: SparkSession, output: str) -> DataFrame:
    """Return `(day, feed_users, senders, users_ratio)` for days with events in both streams."""
    feed, messenger = (
        table.read(TableStore(spark, output)).select("day", "active_users")
        for table in AUDIENCE_TABLES.values()
    )
    joined = feed.toDF("day", "feed_users").join(
        messenger.toDF("day", "senders"), "day"
    )
    return joined.withColumn("users_ratio", users_ratio("feed_users", "senders"))
