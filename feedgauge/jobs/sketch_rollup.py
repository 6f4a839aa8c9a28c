"""Store daily audience sketches so that reach can be estimated without scanning events."""

from pyspark.sql import DataFrame

from feedgauge.operators.events import union_events
from feedgauge.operators.sketches import daily_audience_sketches, estimate_weekly_reach
from feedgauge.scratch import checkpoint
from feedgauge.sinks.metric_tables import MetricTable
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import conform_feed_actions, conform_message_actions

AUDIENCE_SKETCHES = MetricTable(
    "audience_sketches",
    {"source": "string", "day": "date", "country": "string"},
    {"sketch": "binary"},
)


def store_audience_sketches(
    store: TableStore, feed: DataFrame, messages: DataFrame, users: DataFrame
) -> None:
    """Upsert sketches for the days that the events cover. Existing sketches are replaced, so pass complete days."""
    events = union_events(conform_feed_actions(feed), conform_message_actions(messages))
    sketches = checkpoint(daily_audience_sketches(events, users))
    with store.revision():
        AUDIENCE_SKETCHES.upsert(store, sketches, AUDIENCE_SKETCHES.days_of(sketches))


def read_weekly_reach(store: TableStore) -> DataFrame:
    """Estimate weekly reach and overlap per country using only the stored sketches."""
    return estimate_weekly_reach(AUDIENCE_SKETCHES.read(store))
