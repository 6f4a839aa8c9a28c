"""Incrementally update the stored daily and 15-minute metrics as new and late events are delivered.

Additive counts from a delivery are added to the stored totals. Distinct user counts are added too, minus the users
that earlier deliveries already counted in the same period. To identify them, each delivery is stored in a membership
table with one row per period and member, partitioned by day and sorted by period. Events are never reprocessed, and
only the members of the affected periods are read. A day partition is compacted once it holds many deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from feedgauge.functions.periods import to_utc_date
from feedgauge.jobs.deliveries import Delivery
from feedgauge.operators.daily import MESSENGER_METRICS
from feedgauge.operators.events import union_events, filter_valid_time
from feedgauge.operators.measures import (
    APP_BUCKET_SPEC,
    FEED_DAILY_SPEC,
    MESSENGER_DAILY_SPEC,
    sums,
)
from feedgauge.operators.series import alert_series, count_by_user_bucket
from feedgauge.sinks.metric_tables import MetricTable
from feedgauge.sinks.store import TableStore, Table
from feedgauge.sources.schemas import conform_feed_actions, conform_message_actions

DAILY_METRICS = MetricTable(
    "daily_metrics",
    key={"day": "date"},
    values=dict.fromkeys(
        [*FEED_DAILY_SPEC.names, *MESSENGER_METRICS, "last_delivery"], "bigint"
    ),
)
BUCKET_METRICS = MetricTable(
    "bucket_metrics",
    key={"source": "string", "bucket": "timestamp"},
    values=dict.fromkeys(
        [*APP_BUCKET_SPEC.names, "first_delivery", "last_delivery"], "bigint"
    ),
)


def upsert_daily_metrics(
    store: TableStore, delivery: Delivery, feed: DataFrame, messages: DataFrame
) -> None:
    """Merge a delivery into `DAILY_METRICS`."""
    feed, messages = (
        filter_valid_time(delivery.rows_of(events)).withColumn(
            "day", to_utc_date("time")
        )
        for events in (conform_feed_actions(feed), conform_message_actions(messages))
    )
    feed_users = feed.groupBy("day", "user_id").agg(*FEED_DAILY_SPEC.row_counts())
    senders = messages.groupBy("day", "user_id").agg(*MESSENGER_DAILY_SPEC.row_counts())
    receivers = messages.select("day", col("receiver_id").alias("user_id")).distinct()
    members = (
        feed_users.withColumn("audience", lit("dau"))
        .unionByName(
            senders.withColumn("audience", lit("message_senders")),
            allowMissingColumns=True,
        )
        .unionByName(
            receivers.withColumn("audience", lit("message_receivers")),
            allowMissingColumns=True,
        )
    )
    _merge(
        store,
        delivery,
        DAILY_METRICS,
        members,
        [*FEED_DAILY_SPEC.distinct, *MESSENGER_DAILY_SPEC.distinct],
    )


def upsert_bucket_metrics(
    store: TableStore, delivery: Delivery, feed: DataFrame, messages: DataFrame
) -> None:
    """Merge a delivery into `BUCKET_METRICS`."""
    events = delivery.rows_of(
        union_events(conform_feed_actions(feed), conform_message_actions(messages))
    )
    members = count_by_user_bucket(events).withColumns(
        {"day": to_utc_date("bucket"), "audience": lit("active_users")}
    )
    _merge(store, delivery, BUCKET_METRICS, members, list(APP_BUCKET_SPEC.distinct))


def stored_series(store: TableStore) -> DataFrame:
    """Read `BUCKET_METRICS` as the six alert series, which any detector can use instead of raw events."""
    series = alert_series(BUCKET_METRICS.read(store))
    return series.select(
        "source", "metric", "bucket", "value", "first_delivery", "last_delivery"
    )


def _merge(
    store: TableStore,
    delivery: Delivery,
    metrics: MetricTable,
    members: DataFrame,
    audiences: list[str],
) -> None:
    """Merge `members`, which has one row of counts per period, `audience` and `user_id`, into the metric table."""
    batch_id = delivery.batch_for(metrics.name)
    if store.holds(batch_id):
        return
    member_key = [*metrics.key, "audience", "user_id"]
    members_table = Table(
        f"{metrics.name}_members",
        dict(members.dtypes),
        ("day",),
        tuple(member_key),
        accumulates=True,
    )
    count_cols = [name for name in members.columns if name not in (*member_key, "day")]
    with store.revision(batch_id):
        store.write(members_table, members)
        # Read the delivery back so Spark has size statistics for it. If it is small, Spark can broadcast it and avoid
        # shuffling the existing members.
        incoming = store.written(members_table)
        days = store.touched(members_table)
        existing = (
            TableStore(store.spark, store.root)
            .read(members_table, day=days)
            .select(member_key)
        )
        if "bucket" in metrics.key and existing.inputFiles():
            existing = existing.where(_build_bucket_predicate(incoming))
        already_counted = existing.join(incoming, member_key, "left_semi").distinct()
        signed_members = incoming.withColumn(
            "sign", col("user_id").isNotNull().cast("long")
        ).unionByName(
            already_counted.withColumn("sign", lit(-1)), allowMissingColumns=True
        )
        deltas = signed_members.withColumns(
            {
                **{
                    name: when(col("audience") == name, col("sign"))
                    for name in audiences
                },
                **dict.fromkeys(
                    ["first_delivery", "last_delivery"], lit(delivery.number)
                ),
            }
        )
        metrics.add(
            store, deltas.fillna(0), days, first_delivery=F.min, last_delivery=F.max
        )
    store.compact(
        members_table,
        lambda df: df.groupBy(member_key).agg(*sums(*count_cols)),
        day=days,
    )


def _build_bucket_predicate(df: DataFrame) -> str:
    """Build a filter on the buckets in `df` for Parquet predicate pushdown. It lists at most 96 buckets per day."""
    bucket_starts = [
        start for (start,) in df.select(unix_seconds("bucket")).distinct().collect()
    ]
    return f"bucket IN ({', '.join(f'timestamp_seconds({start})' for start in bucket_starts)})"
