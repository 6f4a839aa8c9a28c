"""Named queries for audience, session and account analytics."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import accounts, audience, circles, replies
from feedgauge.plans.defaults import load_all_events
from feedgauge.sources.tables import TableReader


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both."""
    return audience.audience_overlap(load_all_events(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact 1-day, 7-day and 30-day active users and stickiness."""
    return audience.rolling_active_users(load_all_events(spark, folder))


def weekly_audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return audience.weekly_audience_flow(load_all_events(spark, folder))


def messenger_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute messenger adoption and time to first message for each feed cohort."""
    return audience.messenger_adoption(load_all_events(spark, folder))


def app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events across feed and messenger."""
    return audience.app_sessions(load_all_events(spark, folder))


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active accounts per source and day."""
    return accounts.top_accounts(load_all_events(spark, folder))


def user_activity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sigma test on each account's daily activity."""
    return accounts.user_activity_anomalies(load_all_events(spark, folder))


def user_ctr_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a weekly histogram of per-user click-through rates."""
    return accounts.user_ctr_histogram(TableReader(spark, folder).feed_actions())


def messenger_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the user messaging graph."""
    return circles.messenger_connected_components(
        TableReader(spark, folder).message_actions()
    )


def messenger_reply_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's messages that get a reply within 24 hours, and measure their reply times."""
    return replies.messenger_reply_times(TableReader(spark, folder).message_actions())
