"""Messenger reply rates and reply times."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from feedgauge.functions.numbers import safe_divide
from feedgauge.functions.periods import DAY, seconds, to_utc_date
from feedgauge.operators.events import filter_valid_time
from feedgauge.operators.measures import sums
from feedgauge.scratch import checkpoint

WAIT_QUANTILES = {"median_wait": 0.5, "p90_wait": 0.9}


def messenger_reply_times(messages: DataFrame) -> DataFrame:
    """Compute `(day, messages, answered, reply_rate, median_wait, p90_wait)`, with exact wait times in seconds.

    A message's reply is the earliest strictly later message in the opposite direction, if sent within 24 hours.
    One reply may answer many messages. Self-addressed messages and those with a null sender or receiver are excluded.
    """
    wait_counts = checkpoint(
        _compute_wait_counts(messages).groupBy("day", "wait").agg(*sums("messages"))
    )
    answered_count = F.sum(when(col("wait").isNotNull(), col("messages")).otherwise(0))
    daily_counts = wait_counts.groupBy("day").agg(
        *sums("messages"), answered_count.alias("answered")
    )
    return daily_counts.withColumn(
        "reply_rate", safe_divide("answered", "messages")
    ).join(_compute_wait_quantiles(wait_counts.dropna()), "day", "left")


def _compute_wait_counts(messages: DataFrame) -> DataFrame:
    """Return `(day, wait, messages)` rows, with a null `wait` for unanswered messages.

    The window is partitioned by user pair and day, so even the busiest pair is spread across tasks. Only the next
    day's first message in each direction can be a reply, so those two are copied into the current day's partition.
    """
    is_low_to_high = col("user_id") < col("receiver_id")
    event_micros = unix_micros("time")
    pair_key = least("user_id", "receiver_id").alias("low"), greatest(
        "user_id", "receiver_id"
    ).alias("high")
    valid_messages = filter_valid_time(messages).where("user_id <> receiver_id")
    timestamp_counts = valid_messages.groupBy(
        *pair_key, to_utc_date("time").alias("day"), event_micros.alias("at")
    ).agg(count_if(is_low_to_high).alias("up"), count_if(~is_low_to_high).alias("down"))
    next_day_first_messages = (
        valid_messages.groupBy(
            *pair_key,
            date_sub(to_utc_date("time"), 1).alias("day"),
            is_low_to_high.cast("long").alias("up"),
        )
        .agg(F.min(event_micros).alias("at"))
        .withColumns({"down": 1 - col("up"), "is_copy": lit(True)})
    )
    lookahead_window = (
        Window.partitionBy("low", "high", "day")
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_wait_struct(direction: str, reply_direction: str) -> Column:
        wait = (col(f"next_{reply_direction}") - col("at")) / 1e6
        return struct(
            when(wait <= seconds(DAY), wait).alias("wait"),
            col(direction).alias("messages"),
        )

    return (
        timestamp_counts.unionByName(next_day_first_messages, allowMissingColumns=True)
        .withColumns(
            {
                f"next_{direction}": F.min(when(col(direction) > 0, col("at"))).over(
                    lookahead_window
                )
                for direction in ("up", "down")
            }
        )
        .where("is_copy IS NULL")
        .select(
            "day",
            inline(
                array(build_wait_struct("up", "down"), build_wait_struct("down", "up"))
            ),
        )
        .where("messages > 0")
    )


def _compute_wait_quantiles(wait_counts: DataFrame) -> DataFrame:
    """Compute exact daily wait quantiles.

    A histogram with one-second bins locates the few bins containing the target ranks, so no task sorts a full day.
    """
    positions = {
        name: quantile * (col("n") - 1) for name, quantile in WAIT_QUANTILES.items()
    }
    start_rank = col("before")
    end_rank = col("before") + col("messages")

    def rank_weight(position: Column) -> Column:
        """Return the linear interpolation weight that `position` assigns to the ranks in `[start_rank, end_rank)`."""
        return greatest(
            least(end_rank, position + 1) - greatest(start_rank, position), lit(0.0)
        )

    wait_counts = wait_counts.withColumn("second", floor("wait"))
    day_window = Window.partitionBy("day")
    target_bins = (
        wait_counts.groupBy("day", "second")
        .agg(*sums("messages"))
        .withColumn("n", F.sum("messages").over(day_window))
        .withColumn(
            "before",
            F.sum("messages").over(day_window.orderBy("second")) - col("messages"),
        )
        .where(
            reduce(or_, (rank_weight(position) > 0 for position in positions.values()))
        )
    )
    offset_in_bin = F.sum("messages").over(
        Window.partitionBy("day", "second").orderBy("wait")
    ) - col("messages")
    return (
        wait_counts.join(target_bins.drop("messages"), ["day", "second"])
        .withColumn("before", start_rank + offset_in_bin)
        .groupBy("day")
        .agg(
            *(
                F.sum(col("wait") * rank_weight(position)).alias(name)
                for name, position in positions.items()
            )
        )
    )
