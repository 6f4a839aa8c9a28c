"""Approximate aggregations using fixed-size sketches, for when shuffling one row per user is too expensive.

Each task pre-aggregates its own rows and only the sketches are shuffled, except where user countries must be joined in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_micros,
    when,
)

from feedgauge.functions.periods import (
    DAY,
    floor_timestamp,
    shift,
    to_utc_date,
    week_start,
)
from feedgauge.operators.events import (
    FEED,
    MESSENGER,
    filter_valid_time_and_user,
    aggregate_per_source,
    filter_valid_time,
    with_segments,
)

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB, and nearly exact at low cardinalities.
REGISTER_BITS = 14

_DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_NUM_MERGE_GROUPS = 256


def approx_bucket_audiences(
    events: DataFrame, register_bits: int = REGISTER_BITS
) -> DataFrame:
    """Estimate distinct users for each bucket and for the trailing 24-hour window that ends with it.

    The window is split into the current day so far and the remainder of the previous day. Both are cumulative unions
    within one day, so each sketch is merged twice instead of once for each of the 96 windows that contain it.
    """
    agg_exprs = count("*").alias("events"), hll_sketch_agg(
        "user_id", register_bits
    ).alias("users")
    bucket_sketches = aggregate_per_source(
        filter_valid_time(events),
        lambda df: df.groupBy(floor_timestamp("time").alias("bucket")).agg(*agg_exprs),
    )
    # Each bucket is exploded into two rows: one at its own timestamp and one shifted forward by a day.
    is_shifted = col("carried")
    effective_time = when(is_shifted, shift("bucket", DAY)).otherwise(col("bucket"))
    day_window = Window.partitionBy("source", to_utc_date("clock"))
    forward_window = day_window.orderBy("clock", "carried").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward_window = day_window.orderBy(desc("clock"), "carried").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_sketch = when(
        hll_sketch_estimate("day_before") > 0, hll_union("so_far", "day_before")
    )
    return (
        bucket_sketches.withColumn("carried", explode(lit([False, True])))
        .withColumn("clock", effective_time)
        .withColumn(
            "so_far",
            hll_union_agg(when(~is_shifted, col("users"))).over(forward_window),
        )
        .withColumn(
            "day_before",
            hll_union_agg(when(is_shifted, col("users"))).over(backward_window),
        )
        .withColumn("users_24h", hll_sketch_estimate(coalesce(merged_sketch, "so_far")))
        .where(~is_shifted)
        .select(
            "source",
            "bucket",
            "events",
            hll_sketch_estimate("users").alias("active_users"),
            "users_24h",
        )
    )


def daily_audience_sketches(
    events: DataFrame, users: DataFrame, register_bits: int = REGISTER_BITS
) -> DataFrame:
    """Build mergeable HyperLogLog sketches of active users as `(source, day, country, sketch)`."""
    day = to_utc_date("time").alias("day")
    user_days = aggregate_per_source(
        filter_valid_time_and_user(events),
        lambda df: df.select(day, "user_id").distinct(),
    )
    return (
        with_segments(user_days, users, ["country"])
        .groupBy("source", "day", "country")
        .agg(hll_sketch_agg("user_id", register_bits).alias("sketch"))
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users of the feed, the messenger, either and both per week and country, from daily sketches."""

    def estimate_distinct_users(*sources: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("source").isin(*sources), col("sketch")))
        )

    weekly_reach = sketches.groupBy(week_start("day").alias("week"), "country").agg(
        estimate_distinct_users(FEED).alias("feed_users"),
        estimate_distinct_users(MESSENGER).alias("senders"),
        estimate_distinct_users(FEED, MESSENGER).alias("app_users"),
    )
    overlap = col("feed_users") + col("senders") - col("app_users")
    return weekly_reach.withColumn(
        "both_users", greatest(least(overlap, "feed_users", "senders"), lit(0))
    )


def approx_arrival_delay_quantiles(
    events: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate p50, p95 and p99 and the maximum of arrival delay in seconds, per source and day."""
    delay_seconds = (unix_micros("arrived_at") - unix_micros("time")) / 1e6
    agg_exprs = (
        count("*").alias("events"),
        percentile_approx(
            delay_seconds, list(_DELAY_QUANTILES.values()), round(1 / rank_error)
        ).alias("quantiles"),
        F.max(delay_seconds).alias("max_delay"),
    )
    daily_stats = aggregate_per_source(
        filter_valid_time(events),
        lambda df: df.groupBy(to_utc_date("time").alias("day")).agg(*agg_exprs),
    )
    quantile_cols = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(_DELAY_QUANTILES)
    )
    return daily_stats.select("source", "day", "events", *quantile_cols, "max_delay")


def approx_heavy_accounts(
    feed: DataFrame, messages: DataFrame, inverse_threshold: int = 1000
) -> DataFrame:
    """Find heavy hitters: accounts with over `1 / inverse_threshold` of feed actions, sent or received messages.

    A frequent-items sketch with m counters overcounts by at most 3.5 / m of the total and never undercounts. It is
    sized to keep the error below half the threshold, so there are no false negatives and no account below half the
    threshold is reported.
    """
    user_ids_by_role = (
        feed.select(lit("reader").alias("role"), "user_id")
        .union(messages.select(lit("sender"), "user_id"))
        .union(messages.select(lit("receiver"), "receiver_id"))
        .where("user_id IS NOT NULL")
    )
    num_counters = 8 * inverse_threshold
    # Aggregate in two stages so that no single task has to merge the sketches of all scan tasks.
    sketches = (
        user_ids_by_role.withColumn(
            "merge_group", spark_partition_id() % _NUM_MERGE_GROUPS
        )
        .groupBy("role", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
        .groupBy("role")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    candidates = sketches.select(
        "role",
        "total",
        inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_threshold})")),
    )
    return candidates.where(col("count") * inverse_threshold > col("total")).select(
        "role", col("item").alias("user_id"), col("count").alias("events"), "total"
    )
