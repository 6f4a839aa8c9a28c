"""Exact distinct user counts in a stream.

Structured Streaming does not support distinct aggregations. A set per bucket would put all its users in one state row,
and deduplicating would shuffle every row of a high-volume user to one task. Instead, we keep a running count per bucket
and user, which benefits from partial aggregation. A user is new to a bucket if their running count equals their row
count in the current batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from feedgauge.functions.periods import floor_timestamp, seconds, shift
from feedgauge.operators.events import filter_valid_time
from feedgauge.operators.measures import MetricSpec


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{seconds(duration)} seconds"


def filter_within_lateness(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Keep events whose event time is within `lateness` of their arrival time.

    Unlike dropping late data at the watermark, this does not depend on micro-batch boundaries.
    """
    return events.where(
        col("time").between(
            shift("arrived_at", -lateness), shift("arrived_at", lateness)
        )
    )


def with_running_counts(
    events: DataFrame, bucket_width: timedelta, lateness: timedelta
) -> DataFrame:
    """Add `bucket` to the events and union them with one `rows_so_far` row per bucket and user in the batch.

    Running counts expire `lateness` after their bucket ends. Spark uses the minimum of a query's watermarks, so the
    one on `arrived_at` prevents a device whose clock runs ahead from expiring them early.
    """
    bucketed_events = events.withColumn("bucket", floor_timestamp("time", bucket_width))
    watermark_delay = to_interval_string(lateness + bucket_width)
    running_counts = (
        filter_valid_time(bucketed_events)
        .withWatermark("bucket", watermark_delay)
        .groupBy("bucket", "user_id")
        .agg(count("*").alias("rows_so_far"))
    )
    return bucketed_events.withWatermark("arrived_at", watermark_delay).unionByName(
        running_counts, allowMissingColumns=True
    )


def is_first_occurrence() -> Column:
    """Return an aggregate over a running count row and its batch's events that is true if there were no earlier events."""
    return F.max("rows_so_far") == count_if(col("rows_so_far").isNull())


def compute_user_deltas(batch: DataFrame, measures: MetricSpec) -> DataFrame:
    """Compute metric deltas per bucket and user from a micro-batch of `with_running_counts` output.

    An out-of-order file can contain events whose running counts have expired. There is no way to tell whether those
    users were already counted, so their rows are flagged `is_expired` and each user is treated as new.
    """
    is_new_user = coalesce("is_new", lit(True)) & col("user_id").isNotNull()
    is_event = col("rows_so_far").isNull()
    return (
        batch.groupBy("bucket", "user_id")
        .agg(
            is_first_occurrence().alias("is_new"),
            *(
                count_if(is_event & expr(condition)).alias(name)
                for name, condition in measures.counts.items()
            ),
        )
        .withColumns(
            {
                **dict.fromkeys(measures.distinct, is_new_user.cast("long")),
                "is_expired": isnull("is_new"),
            }
        )
        .drop("is_new")
    )
