"""Named queries for daily and 15-minute metrics."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DatetimeLike
from feedgauge.operators import daily, reports, series, significance
from feedgauge.plans.defaults import AS_OF, load_event_tables
from feedgauge.sources.tables import TableReader


def feed_daily_metrics(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Compute the feed's active users, views, likes and click-through rate for each of the last seven days."""
    return daily.feed_daily_metrics(TableReader(spark, folder).feed_actions(), as_of)


def feed_daily_summary(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return yesterday's feed metrics as numeric values and as a formatted chat message."""
    yesterday_metrics = daily.feed_daily_metrics(
        TableReader(spark, folder).feed_actions(), as_of, days=1
    )
    return reports.feed_daily_summary(yesterday_metrics, as_of)


def feed_weekly_panels(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the data points for the feed report's four trend panels."""
    return reports.feed_weekly_panels(feed_daily_metrics(spark, folder, as_of))


def messenger_daily_metrics(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Count messages, senders and recipients for each of the last seven days."""
    return daily.messenger_daily_metrics(
        TableReader(spark, folder).message_actions(), as_of
    )


def messenger_daily_long(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the last seven days of messenger metrics in long format, one row per chart bar, with display names."""
    return reports.messenger_daily_long(
        messenger_daily_metrics(spark, folder, as_of), reports.DISPLAY_NAMES
    )


def audience_ratio(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Compute the ratio of feed users to message senders for each of the last seven days, with a label."""
    return audience_ratio_series(spark, folder, as_of).withColumnRenamed(
        "value", "users_ratio"
    )


def audience_ratio_series(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the data points for the audience ratio trend line."""
    return reports.audience_ratio_series(
        daily.audience_ratio(*load_event_tables(spark, folder), as_of)
    )


def feed_bucket_metrics(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Compute feed metrics for each closed 15-minute bucket in the last 24 hours."""
    return series.feed_bucket_metrics(TableReader(spark, folder).feed_actions(), as_of)


def messenger_bucket_metrics(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Count senders and messages for each closed 15-minute bucket in the last 24 hours."""
    return series.messenger_bucket_metrics(
        TableReader(spark, folder).message_actions(), as_of
    )


def app_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Combine feed and messenger metrics for every day, with week-over-week change."""
    return daily.app_daily_overview(*load_event_tables(spark, folder))


def feed_metrics_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact feed metrics per hour, day, week and month."""
    return daily.feed_metrics_by_grain(TableReader(spark, folder).feed_actions())


def feed_metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily feed metrics by platform, country and origin, with all subtotals."""
    reader = TableReader(spark, folder)
    return daily.feed_metrics_by_segment(reader.feed_actions(), reader.app_users())


def ctr_change_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the week-over-week change in each day's click-through rate is statistically significant."""
    return significance.ctr_change_significance(
        TableReader(spark, folder).feed_actions()
    )
