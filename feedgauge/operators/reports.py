"""Format metrics as report messages and chart data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from feedgauge.functions.columns import ColumnOrName, column
from feedgauge.functions.numbers import format_fixed, format_plain
from feedgauge.functions.periods import (
    DatetimeLike,
    format_utc_timestamp,
    last_complete_days,
)
from feedgauge.functions.templates import render
from feedgauge.operators.daily import FEED_METRICS, MESSENGER_METRICS
from feedgauge.operators.events import FEED

SUMMARY_TEMPLATE = (
    "Feed metrics for {date}\nDAU: {dau}\nViews: {views}\nLikes: {likes}\nCTR: {ctr}"
)
ALERT_TEMPLATE = (
    "Anomaly in {source} metric {metric}\n"
    "Current value {value}, a deviation of {deviation_pct}% from the mean\n"
    "Bucket from {bucket} UTC"
)
DISPLAY_NAMES = {
    "dau": "Daily active users",
    "active_users": "Active users",
    "views": "Views",
    "likes": "Likes",
    "ctr": "Click-through rate",
    "messages_sent": "Messages",
    "message_senders": "People writing",
    "message_receivers": "People written to",
    "users_ratio": "Feed users per sender",
}


def with_summary_text(daily: DataFrame, template: str = SUMMARY_TEMPLATE) -> DataFrame:
    """Add `ctr_text` and the chat message `text` to daily feed metrics."""
    text = render(
        template, date="date", dau="dau", views="views", likes="likes", ctr="ctr_text"
    )
    return daily.withColumn("ctr_text", format_fixed("ctr")).withColumn("text", text)


def feed_daily_summary(
    daily: DataFrame, as_of: DatetimeLike, template: str = SUMMARY_TEMPLATE
) -> DataFrame:
    """Return yesterday's feed metrics and summary text, with no fallback to another day if yesterday had no events."""
    yesterday = last_complete_days(as_of, 1).start.date()
    return with_summary_text(
        daily.where(col("date") == yesterday.isoformat()), template
    )


def feed_weekly_panels(daily: DataFrame) -> DataFrame:
    """Unpivot daily feed metrics to `(metric, date, value)` for the four trend panels, adding their date range."""
    metric_window = Window.partitionBy("metric")
    return daily.unpivot("date", list(FEED_METRICS), "metric", "value").select(
        "metric",
        "date",
        "value",
        F.min("date").over(metric_window).alias("period_start"),
        F.max("date").over(metric_window).alias("period_end"),
    )


def messenger_daily_long(
    daily: DataFrame, display_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot daily messenger metrics to one `(date, type, value)` row per chart bar, preserving other columns.

    `type` is the metric's entry in `display_names`, defaulting to the metric name.
    """
    id_columns = [name for name in daily.columns if name not in MESSENGER_METRICS]
    value_columns = [
        col(name).alias((display_names or {}).get(name, name))
        for name in MESSENGER_METRICS
    ]
    return daily.unpivot(id_columns, value_columns, "type", "value")


def audience_ratio_series(ratios: DataFrame) -> DataFrame:
    """Return `(date, value, label)` for the audience ratio trend line, with labels such as '2.0' and '1.83'."""
    return ratios.select(
        "date",
        col("users_ratio").alias("value"),
        format_plain("users_ratio", 1).alias("label"),
    )


def alert_messages(
    results: DataFrame, dashboard_url: str | None = None, template: str = ALERT_TEMPLATE
) -> DataFrame:
    """Filter detector results to anomalies and add the alert `text`.

    The dashboard only covers the feed, so only feed alerts link to it.
    """
    body = render(
        template,
        source="source",
        metric="metric",
        bucket=format_utc_timestamp("bucket"),
        value=format_plain("value"),
        deviation_pct=format_fixed("deviation_pct"),
    )
    link = when(col("source") == FEED, lit(dashboard_url).cast("string"))
    text = concat_ws("\nDashboard: ", body, link)
    return results.where("is_anomaly").withColumns(
        {"dashboard_url": link, "text": text}
    )


def chart_point_columns(
    chart: Column,
    series: ColumnOrName,
    x: ColumnOrName,
    y: ColumnOrName,
    label: ColumnOrName | None = None,
) -> list[Column]:
    """Build the columns of the chart table. `label` defaults to the formatted `y` value."""
    return [
        chart.alias("chart"),
        column(series).cast("string").alias("series"),
        column(x).cast("string").alias("x"),
        column(y).cast("double").alias("y"),
        (format_plain(y) if label is None else column(label)).alias("label"),
    ]


def with_display_names(
    points: DataFrame, display_names: Mapping[str, str] | None
) -> DataFrame:
    """Replace `series` values with their display names, leaving unmapped values unchanged."""
    return (
        points.replace(dict(display_names), subset=["series"])
        if display_names
        else points
    )
