"""Replay the alert job over the full history and suppress repeated alerts with a cooldown."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_sort,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from feedgauge.functions.periods import BUCKET, HOUR, seconds, shift
from feedgauge.operators.anomalies import (
    DEFAULT_BASELINE,
    CHECK_KEY,
    DEFAULT_SIGMAS,
    evaluate_latest_points,
)
from feedgauge.operators.series import SERIES_KEY

DEFAULT_COOLDOWN = HOUR


def replay_alert_runs(
    series: DataFrame,
    sigmas: float = DEFAULT_SIGMAS,
    baseline: timedelta = DEFAULT_BASELINE,
) -> DataFrame:
    """Return the alerts that fire at each 15-minute `slot`.

    Each run tests the latest available bucket, so during an outage the same bucket fires until it leaves the baseline.
    """
    offset_seconds = explode(
        sequence(lit(seconds(BUCKET)), lit(seconds(baseline)), lit(seconds(BUCKET)))
    )
    slot = timestamp_seconds(unix_seconds("bucket") + col("ahead"))
    points_by_slot = series.withColumn("ahead", offset_seconds).withColumn("slot", slot)
    return evaluate_latest_points(points_by_slot, CHECK_KEY, sigmas).where("is_anomaly")


def with_cooldown(
    alerts: DataFrame, cooldown: timedelta = DEFAULT_COOLDOWN
) -> DataFrame:
    """Add `is_sent` and `last_sent_at`. An alert is suppressed if its series sent one less than `cooldown` earlier.

    Suppressed alerts do not extend the cooldown, so each decision depends on the previous one. However, an alert after
    a gap of at least `cooldown` is always sent, which splits a series into short, independent groups.
    """

    def append_if_sent(acc: Column, slot: Column) -> Column:
        is_suppressed = slot < shift(try_element_at(acc, lit(-1)), cooldown)
        return when(is_suppressed, acc).otherwise(array_append(acc, slot))

    ordered_window = Window.partitionBy(*SERIES_KEY).orderBy("slot")
    slots = array_sort(
        collect_list("slot").over(Window.partitionBy(*SERIES_KEY, "spell"))
    )
    sent_slots = aggregate(
        "slots", array().cast("array<timestamp_ltz>"), append_if_sent
    )
    return (
        alerts.withColumn(
            "after_quiet",
            col("slot") >= shift(lag("slot").over(ordered_window), cooldown),
        )
        .withColumn("spell", count_if("after_quiet").over(ordered_window))
        .withColumn("slots", slots)
        .withColumn("is_sent", array_contains(sent_slots, col("slot")))
        .withColumn(
            "last_sent_at",
            F.max(when(col("is_sent"), col("slot"))).over(ordered_window),
        )
        .drop("after_quiet", "spell", "slots")
    )
