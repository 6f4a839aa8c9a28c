"""Incrementally maintain users' first-seen days and the cohort table, without rescanning earlier events.

Each delivery appends rows for only its own users to a per-user table. These partial aggregates are merged on read
and compacted every few deliveries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    coalesce,
    collect_list,
    concat,
    flatten,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from feedgauge.functions.periods import to_utc_date
from feedgauge.jobs.deliveries import Delivery
from feedgauge.operators.events import filter_valid_time_and_user
from feedgauge.operators.measures import sums
from feedgauge.scratch import prepare_lookup_table
from feedgauge.sinks.store import TableStore, Table
from feedgauge.sources.schemas import conform_feed_actions

FEED_USERS = Table(
    "feed_users",
    {
        "user_id": "bigint",
        "start_day": "date",
        "last_day": "date",
        "events": "bigint",
        "first_delivery": "bigint",
        "last_delivery": "bigint",
    },
    accumulates=True,
)
COHORT_ACTIVITY = Table(
    "cohort_activity", {"start_day": "date", "day": "date", "users": "bigint"}
)

# Active days per user. Each array has at most one entry per calendar day.
ACTIVE_DAYS = Table(
    "cohort_active_days", {"user_id": "bigint", "days": "array<date>"}, accumulates=True
)


def read_feed_users(store: TableStore) -> DataFrame:
    """Return one row per user with their first and last day, first and last delivery, and event count."""
    return _merge_users(store.read(FEED_USERS))


def upsert_feed_users(store: TableStore, delivery: Delivery, feed: DataFrame) -> None:
    """Merge a delivery into `FEED_USERS`. Late events can move a user's `start_day` earlier, but never later."""
    events = filter_valid_time_and_user(delivery.rows_of(conform_feed_actions(feed)))
    batch_id = delivery.batch_for(FEED_USERS.name)
    if store.holds(batch_id):
        return
    # Treat each event as a single-event user history, so the same merge works for events and stored aggregates.
    day = to_utc_date("time")
    delivery_number = lit(delivery.number)
    histories = events.select(
        "user_id", day, day, lit(1), delivery_number, delivery_number
    ).toDF(*FEED_USERS.schema)
    with store.revision(batch_id):
        store.write(FEED_USERS, _merge_users(histories))
    store.compact(FEED_USERS, _merge_users)


def upsert_cohort_activity(
    store: TableStore, delivery: Delivery, feed: DataFrame
) -> None:
    """Merge a delivery into `COHORT_ACTIVITY`.

    If a late event changes a user's first day, all their active days are reassigned to the earlier cohort, and
    `(start_day, day)` cells left with no users are dropped.
    """
    events = filter_valid_time_and_user(delivery.rows_of(conform_feed_actions(feed)))
    batch_id = delivery.batch_for(COHORT_ACTIVITY.name)
    if store.holds(batch_id):
        return
    user_days = (
        events.select("user_id", to_utc_date("time").alias("day"))
        .distinct()
        .repartition("user_id")
    )
    with store.revision(batch_id):
        existing_days = store.read(ACTIVE_DAYS)
        store.write(
            ACTIVE_DAYS,
            user_days.groupBy("user_id").agg(collect_list("day").alias("days")),
        )
        deltas = _compute_cohort_deltas(
            _diff_active_days(existing_days, store.written(ACTIVE_DAYS))
        )
        cells = store.read(COHORT_ACTIVITY).unionByName(deltas)
        store.write(
            COHORT_ACTIVITY,
            cells.groupBy("start_day", "day").agg(*sums("users")).where("users > 0"),
        )
    store.compact(ACTIVE_DAYS, _merge_days)


def _merge_users(histories: DataFrame) -> DataFrame:
    merged = histories.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in ("start_day", "first_delivery")),
        *(F.max(name).alias(name) for name in ("last_day", "last_delivery")),
        *sums("events"),
    )
    return merged.select(*FEED_USERS.schema)


def _merge_days(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("user_id").agg(
        array_distinct(flatten(collect_list("days"))).alias("days")
    )


def _diff_active_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the previously `known` and newly `added` active days of each user in the delivery."""
    stored = _merge_days(
        existing.join(
            prepare_lookup_table(incoming.select("user_id")), "user_id", "left_semi"
        )
    )
    known_days = coalesce("stored", array())
    return incoming.join(stored.toDF("user_id", "stored"), "user_id", "left").select(
        known_days.alias("known"), array_except("days", known_days).alias("added")
    )


def _compute_cohort_deltas(active_days: DataFrame) -> DataFrame:
    """Return `(start_day, day, users)` deltas: +1 for each cell a user is added to, -1 for each they leave."""

    def build_deltas(start_day: Column, days_col: str, delta: int) -> Column:
        return transform(
            days_col,
            lambda day: struct(
                start_day.alias("start_day"),
                day.alias("day"),
                lit(delta).alias("users"),
            ),
        )

    old_start = array_min("known")
    new_start = least(old_start, array_min("added"))
    added_deltas = build_deltas(new_start, "added", 1)
    reassigned_deltas = concat(
        added_deltas,
        build_deltas(new_start, "known", 1),
        build_deltas(old_start, "known", -1),
    )
    deltas = when(new_start < old_start, reassigned_deltas).otherwise(added_deltas)
    return active_days.where("size(added) > 0").select(inline(deltas))
