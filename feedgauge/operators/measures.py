"""Metric definitions shared by the batch, incremental and streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from feedgauge.functions.columns import ColumnOrName
from feedgauge.functions.numbers import safe_divide, round_half_even
from feedgauge.operators.events import MESSENGER, filter_valid_time

IS_VIEW = "action = 'view'"
IS_LIKE = "action = 'like'"
IS_MESSAGE = f"source = '{MESSENGER}'"
HAS_USER = "user_id IS NOT NULL"
ALL_ROWS = "true"


@dataclass(frozen=True, eq=False)
class MetricSpec:
    """A set of metric definitions.

    `distinct` maps a metric name to the id column whose distinct values it counts; these are not additive over time.
    `counts` maps a metric name to the SQL predicate for the rows it counts; these are additive.
    """

    distinct: Mapping[str, str]
    counts: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """All metric names, in output order."""
        return [*self.distinct, *self.counts]

    def row_counts(self) -> list[Column]:
        """Return aggregate expressions for the `counts` metrics only."""
        return [
            expr(f"count_if({condition})").alias(name)
            for name, condition in self.counts.items()
        ]

    def aggregates(self) -> list[Column]:
        """Return aggregate expressions that compute all metrics from raw events."""
        return [
            *(
                count_distinct(id_col).alias(name)
                for name, id_col in self.distinct.items()
            ),
            *self.row_counts(),
        ]

    def over_users(self) -> list[Column]:
        """Return aggregate expressions that roll up all metrics from per-user `row_counts`."""
        return [
            *(count(id_col).alias(name) for name, id_col in self.distinct.items()),
            *sums(*self.counts),
        ]


# The daily report includes views and likes with a null `user_id`; the alert series exclude them.
FEED_DAILY_SPEC = MetricSpec({"dau": "user_id"}, {"views": IS_VIEW, "likes": IS_LIKE})
MESSENGER_DAILY_SPEC = MetricSpec(
    {"message_senders": "user_id", "message_receivers": "receiver_id"},
    {"messages_sent": HAS_USER},
)
FEED_BUCKET_SPEC = MetricSpec(
    {"active_users": "user_id"},
    {"likes": f"{HAS_USER} AND {IS_LIKE}", "views": f"{HAS_USER} AND {IS_VIEW}"},
)
MESSENGER_BUCKET_SPEC = MetricSpec(
    {"active_users": "user_id"}, {"messages_sent": HAS_USER}
)

# These specs apply to the output of `union_events`.
APP_BUCKET_SPEC = MetricSpec(
    FEED_BUCKET_SPEC.distinct,
    {**FEED_BUCKET_SPEC.counts, "messages_sent": f"{HAS_USER} AND {IS_MESSAGE}"},
)
TRAFFIC_SPEC = MetricSpec({"active_users": "user_id"}, {"events": ALL_ROWS})


def aggregate_metrics(
    events: DataFrame, measures: MetricSpec, *keys: ColumnOrName
) -> DataFrame:
    """Aggregate metrics by `keys`, ignoring events with a null `time`.

    Spark partially aggregates to one row per group and id, then shuffles on both. This avoids skew from high-volume
    days or accounts.
    """
    return filter_valid_time(events).groupBy(*keys).agg(*measures.aggregates())


def sums(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def daily_ctr() -> Column:
    """Return likes per view for reports: unrounded, not capped at 1 and null if there are no views."""
    return safe_divide("likes", "views")


def bucket_ctr() -> Column:
    """Return likes per view for alerting, rounded to three decimals."""
    return round_half_even(daily_ctr(), 3)


def users_ratio(feed_users: ColumnOrName, senders: ColumnOrName) -> Column:
    """Return feed users per message sender, rounded to two decimals. This compares audience sizes, not overlap."""
    return round_half_even(safe_divide(feed_users, senders), 2)
