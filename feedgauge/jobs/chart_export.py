"""Export all report and alert charts, with titles and display names, to a single file for a bot or a dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_add,
    format_string,
    lit,
    map_from_arrays,
    when,
)

from feedgauge.functions.periods import DatetimeLike, day_start, format_utc_timestamp
from feedgauge.jobs.app_report import build_app_chart_points
from feedgauge.operators.anomalies import build_recent_series
from feedgauge.operators.daily import feed_daily_metrics, messenger_daily_metrics
from feedgauge.operators.events import union_events
from feedgauge.operators.reports import (
    DISPLAY_NAMES,
    chart_point_columns,
    feed_weekly_panels,
)
from feedgauge.operators.retention import cohort_activity
from feedgauge.scratch import checkpoint
from feedgauge.sinks.plain import publish_file
from feedgauge.sources.schemas import conform_feed_actions, conform_message_actions

TITLES = {
    "messenger": "Messenger activity by day",
    "audience_ratio": "Feed audience against messenger audience",
    "retention": "Retention of new feed users",
    "feed_alert": "The feed in the last 24 hours",
    "messenger_alert": "The messenger in the last 24 hours",
}


def export_charts(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    as_of: DatetimeLike,
    titles: Mapping[str, str] | None = None,
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write all charts due at `as_of` to `<output>/plain/chart_export.parquet`, and return its catalogue.

    The file has `(chart, series, x, y, label, at, title, display_name)` per point, and a rerun replaces it at once. The
    catalogue has each series with the number and the time span of its points. `titles` by chart and `display_names`
    by series are used as they are, in place of the defaults. The alert charts are there whether or not they fired.
    """
    chart_window = Window.partitionBy("chart")
    feed_title = format_string(
        "Feed metrics from %s to %s",
        F.min("x").over(chart_window),
        F.max("x").over(chart_window),
    )
    cohort_label = concat(lit("First seen on "), "series")
    points = _build_chart_points(
        conform_feed_actions(feed), conform_message_actions(messages), as_of
    ).withColumns(
        {
            "title": coalesce(
                _map_lookup("chart", {**TITLES, **(titles or {})}), feed_title
            ),
            "display_name": coalesce(
                _map_lookup("series", {**DISPLAY_NAMES, **(display_names or {})}),
                cohort_label,
            ),
        }
    )
    return (
        publish_file(points, output, "chart_export")
        .groupBy("chart", "series", "title", "display_name")
        .agg(
            count("*").alias("points"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def _build_chart_points(
    feed: DataFrame, messages: DataFrame, as_of: DatetimeLike
) -> DataFrame:
    """Build the chart points of the feed report, app report and alert jobs, with `at` as the day or bucket start."""
    feed_daily = feed_daily_metrics(feed, as_of)
    messenger_daily = messenger_daily_metrics(messages, as_of)
    feed_daily = checkpoint(feed_daily)
    messenger_daily = checkpoint(messenger_daily)
    feed_points = feed_weekly_panels(feed_daily).select(
        chart_point_columns(lit("feed"), "metric", "date", "value")
    )
    daily_points = feed_points.union(
        build_app_chart_points(
            feed_daily, messenger_daily, cohort_activity(feed, as_of)
        )
    )
    cohort_day = date_add(col("series").try_cast("date"), col("x").try_cast("int"))
    point_time = day_start(
        when(col("chart") == "retention", cohort_day).otherwise(
            col("x").try_cast("date")
        )
    )
    alert_columns = chart_point_columns(
        concat("source", lit("_alert")),
        "metric",
        format_utc_timestamp("bucket"),
        "value",
    )
    alert_points = build_recent_series(union_events(feed, messages), as_of).select(
        *alert_columns, "bucket"
    )
    return daily_points.withColumn("at", point_time).union(alert_points)


def _map_lookup(column_name: str, mapping: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col(column_name)
    ]
