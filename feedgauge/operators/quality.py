"""Data quality checks for invalid and late-arriving events that would silently distort the metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from feedgauge.functions.periods import BUCKET, DAY, floor_timestamp, shift, to_utc_date
from feedgauge.operators.events import FEED, aggregate_per_source, filter_valid_time
from feedgauge.operators.measures import IS_LIKE, IS_VIEW, sums

REPORT_DUE_OFFSET = timedelta(hours=10, minutes=58)


def event_quality_audit(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count the rows failing each data quality check, per source and arrival day. A row can fail several checks.

    `odd_rows` are feed actions other than views and likes, and messages whose receiver is null or the sender.
    `late_rows` arrived after their bucket had closed, and `future_rows` have an event time after their arrival time.
    """
    event_time = col("time")
    arrived_at = col("arrived_at")
    is_valid = when(col("source") == FEED, expr(f"{IS_VIEW} OR {IS_LIKE}")).otherwise(
        col("receiver_id").isNotNull() & ~col("receiver_id").eqNullSafe(col("user_id"))
    )
    row_checks = {
        "null_time": event_time.isNull(),
        "odd_rows": ~coalesce(is_valid, lit(False)),
        "future_rows": event_time > arrived_at,
        "late_rows": arrived_at >= shift(floor_timestamp(event_time), BUCKET),
    }
    user_checks = {
        "null_user": col("user_id").isNull(),
        "unknown_user": col("user_id").isNotNull() & col("registered").isNull(),
    }
    arrival_day = to_utc_date(arrived_at).alias("arrival_day")
    count_exprs = [
        count_if(check).alias(name)
        for name, check in {"total_rows": lit(True), **row_checks}.items()
    ]
    user_counts = aggregate_per_source(
        events, lambda df: df.groupBy(arrival_day, "user_id").agg(*count_exprs)
    )
    daily_counts = (
        user_counts.join(
            users.select("user_id", lit(True).alias("registered")), "user_id", "left"
        )
        .withColumns(
            {
                name: when(check, col("total_rows")).otherwise(0)
                for name, check in user_checks.items()
            }
        )
        .groupBy("source", "arrival_day")
        .agg(
            *sums(
                "total_rows",
                "null_user",
                "null_time",
                "unknown_user",
                "odd_rows",
                "future_rows",
                "late_rows",
            )
        )
    )
    # Only the distinct count has to shuffle raw events, so it is computed separately from the cheaper aggregates.
    distinct_counts = aggregate_per_source(
        events, lambda df: df.drop("source").distinct().groupBy(arrival_day).count()
    )
    return daily_counts.join(distinct_counts, ["source", "arrival_day"]).select(
        *daily_counts.columns, (col("total_rows") - col("count")).alias("repeated_rows")
    )


def report_restatements(
    feed: DataFrame, due_offset: timedelta = REPORT_DUE_OFFSET
) -> DataFrame:
    """Compare each day's metrics as of the report cutoff (`due_offset` after the day ends) with the final values."""
    is_on_time = col("arrived_at") < shift(
        floor_timestamp("time", DAY), DAY + due_offset
    )
    user_counts = (
        filter_valid_time(feed)
        .groupBy(to_utc_date("time").alias("day"), "user_id")
        .agg(
            bool_or(is_on_time).alias("seen_in_time"),
            count_if(expr(IS_VIEW) & is_on_time).alias("reported_views"),
            count_if(expr(IS_VIEW)).alias("final_views"),
            count_if(expr(IS_LIKE) & is_on_time).alias("reported_likes"),
            count_if(expr(IS_LIKE)).alias("final_likes"),
        )
    )
    daily_counts = user_counts.groupBy("day").agg(
        count(when(col("seen_in_time"), col("user_id"))).alias("reported_dau"),
        count("user_id").alias("final_dau"),
        *sums("reported_views", "final_views", "reported_likes", "final_likes"),
    )
    is_restated = "reported_dau != final_dau OR reported_views != final_views OR reported_likes != final_likes"
    return daily_counts.withColumn("is_restated", expr(is_restated))
