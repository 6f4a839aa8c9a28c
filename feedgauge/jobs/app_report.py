"""Daily app-wide report with charts of messenger activity, cohort retention and the audience ratio."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedgauge.functions.periods import DatetimeLike, last_complete_days
from feedgauge.jobs.backfill import replay_logged_runs
from feedgauge.operators.daily import feed_daily_metrics, messenger_daily_metrics
from feedgauge.operators.measures import MESSENGER_DAILY_SPEC, users_ratio
from feedgauge.operators.replay import APP_REPORT
from feedgauge.operators.reports import (
    audience_ratio_series,
    chart_point_columns,
    messenger_daily_long,
    with_display_names,
)
from feedgauge.operators.retention import (
    DEFAULT_NUM_COHORTS,
    cohort_activity,
    retention_cells,
)
from feedgauge.scratch import checkpoint
from feedgauge.sinks.publications import (
    CHARTS,
    RUN,
    due_time_of,
    replace_run,
    replace_runs,
    run_id_at,
)
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import conform_feed_actions, conform_message_actions


def run_app_report(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    as_of: DatetimeLike,
    display_names: Mapping[str, str] | None = None,
    *,
    days: int = 7,
    cohorts: int = DEFAULT_NUM_COHORTS,
    stored_cohorts: DataFrame | None = None,
) -> DataFrame:
    """Publish the three charts for the `as_of` run to the charts table under `output` and return the stored rows.

    `display_names` renames series, for example `{"messages_sent": "Messages"}`. Retention scans the full feed history
    by default. Pass the incrementally maintained cohort table as `stored_cohorts` to read only the last `days` days.
    """
    feed = conform_feed_actions(feed)
    messages = conform_message_actions(messages)
    if stored_cohorts is None:
        activity = cohort_activity(feed, as_of, cohorts)
    else:
        cohort_period = last_complete_days(as_of, cohorts)
        is_recent_cohort = (col("start_day") >= cohort_period.start.date()) & (
            col("start_day") < cohort_period.end.date()
        )
        activity = stored_cohorts.where(
            is_recent_cohort & (col("day") <= cohort_period.end.date())
        )
    messenger_daily = checkpoint(messenger_daily_metrics(messages, as_of, days))
    chart_points = build_app_chart_points(
        feed_daily_metrics(feed, as_of, days), messenger_daily, activity
    )
    store = TableStore(feed.sparkSession, output)
    run_id = run_id_at(as_of)
    with store.revision():
        replace_run(
            store,
            APP_REPORT,
            run_id,
            {CHARTS: with_display_names(chart_points, display_names)},
        )
    return store.read(CHARTS, job=[APP_REPORT], run_id=[run_id]).drop(*RUN)


def build_app_chart_points(
    feed_daily: DataFrame, messenger_daily: DataFrame, activity: DataFrame
) -> DataFrame:
    """Build the points of the three charts from the daily feed and messenger metrics and the cohort activity table."""
    ratios = feed_daily.join(messenger_daily, "date").withColumn(
        "users_ratio", users_ratio("dau", "message_senders")
    )
    ratio_columns = chart_point_columns(
        lit("audience_ratio"), lit("users_ratio"), "date", "value", "label"
    )
    retention_columns = chart_point_columns(
        lit("retention"), "start_day", "day_n", "retention", "label"
    )
    return (
        messenger_daily_long(messenger_daily)
        .select(_messenger_point_columns())
        .union(retention_cells(activity).select(retention_columns))
        .union(audience_ratio_series(ratios).select(ratio_columns))
    )


def backfill_messenger_charts(
    messages: DataFrame, job_runs: DataFrame, output: str, *, days: int = 7
) -> DataFrame:
    """Backfill the messenger chart for every logged app report run, using events as of its last successful attempt.

    The other charts of those runs are preserved.
    """
    run_ids, daily_metrics = replay_logged_runs(
        conform_message_actions(messages),
        job_runs,
        APP_REPORT,
        MESSENGER_DAILY_SPEC,
        days,
    )
    messenger_points = messenger_daily_long(daily_metrics).select(
        "run_id", *_messenger_point_columns()
    )
    store = TableStore(messages.sparkSession, output)
    partition_filters = {"job": [APP_REPORT], "run_id": run_ids}
    is_messenger = col("chart") == "messenger"
    with store.revision():
        other_charts = (
            store.read(CHARTS, **partition_filters).where(~is_messenger).drop("job")
        )
        replace_runs(
            store,
            APP_REPORT,
            run_ids,
            {CHARTS: messenger_points.unionByName(other_charts)},
        )
    published = store.read(CHARTS, **partition_filters).where(is_messenger)
    return published.select(
        due_time_of("run_id").alias("scheduled_at"),
        "chart",
        "series",
        "x",
        "y",
        "label",
        "run_id",
    )


def _messenger_point_columns() -> list[Column]:
    return chart_point_columns(lit("messenger"), "type", "date", "value")
