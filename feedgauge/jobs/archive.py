"""Archive of feed and message events, partitioned by source and event day to enable partition pruning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from feedgauge.functions.periods import to_utc_date
from feedgauge.jobs.deliveries import Delivery
from feedgauge.operators.events import FEED, MESSENGER, union_events, filter_valid_time
from feedgauge.sinks.store import TableStore, Table
from feedgauge.sources import schemas
from feedgauge.sources.schemas import EVENT_DAY

_COLUMNS = {
    "source": "string",
    **schemas.FEED_ACTIONS,
    **schemas.MESSAGE_ACTIONS,
    "arrived_at": "timestamp",
    "delivery": "bigint",
}
ARCHIVE = Table(
    "archive",
    {**_COLUMNS, EVENT_DAY: "date"},
    ("source", EVENT_DAY),
    sort_by=("time",),
    accumulates=True,
)
QUARANTINE = Table("archive_quarantine", _COLUMNS, accumulates=True)


def archive_delivery(
    store: TableStore, delivery: Delivery, feed: DataFrame, messages: DataFrame
) -> None:
    """Append a delivery's events to their daily partitions. Events with a null `time` are quarantined."""
    events = union_events(
        schemas.conform_feed_actions(feed), schemas.conform_message_actions(messages)
    )
    schemas.require_arrival_times(events)
    batch = delivery.batch_for(ARCHIVE.name)
    if store.holds(batch):
        return
    delivered_events = delivery.rows_of(events).withColumn(
        "delivery", lit(delivery.number)
    )
    with store.revision(batch):
        store.write(
            ARCHIVE,
            filter_valid_time(delivered_events).withColumn(
                EVENT_DAY, to_utc_date("time")
            ),
        )
        store.write(
            QUARANTINE, delivered_events.where("time IS NULL").hint("rebalance")
        )


def read_archived_feed(store: TableStore) -> DataFrame:
    """Read the archived feed events, conformed to the feed actions schema."""
    return schemas.conform_feed_actions(store.read(ARCHIVE, source=[FEED]))


def read_archived_messages(store: TableStore) -> DataFrame:
    """Read the archived message events, conformed to the message actions schema."""
    return schemas.conform_message_actions(store.read(ARCHIVE, source=[MESSENGER]))


def manifest(store: TableStore) -> DataFrame:
    """Summarise the archive by source and day: event and user counts, time range and latest delivery number."""
    return (
        store.read(ARCHIVE)
        .groupBy("source", col(EVENT_DAY).alias("day"))
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("delivery").alias("last_delivery"),
        )
    )
