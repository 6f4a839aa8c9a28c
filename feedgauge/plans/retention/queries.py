"""Named queries for cohorts and retention."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DatetimeLike
from feedgauge.operators import retention
from feedgauge.plans.defaults import AS_OF
from feedgauge.sources.tables import TableReader


def first_seen_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed user's first active day."""
    return retention.first_seen_day(TableReader(spark, folder).feed_actions())


def distinct_user_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per feed user and active day, with the user's cohort."""
    return retention.distinct_user_days(TableReader(spark, folder).feed_actions())


def cohort_activity(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Count daily active users for each of the last 15 cohorts."""
    return retention.cohort_activity(TableReader(spark, folder).feed_actions(), as_of)


def retention_matrix(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the share of each of the last 15 cohorts active exactly n days later, pivoted to one column per n."""
    return retention.retention_matrix(cohort_activity(spark, folder, as_of))


def retention_cells(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the retention heatmap cells with their labels and shading."""
    return retention.retention_cells(cohort_activity(spark, folder, as_of))


def retention_curve(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Compute day-n retention by acquisition channel, pooled over all cohorts."""
    tables = TableReader(spark, folder)
    return retention.retention_curve(tables.feed_actions(), tables.app_users(), as_of)


def retention_decay_fit(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Estimate each cohort's retention on days 1, 7 and 30 from a power-law fit."""
    return retention.retention_decay_fit(
        TableReader(spark, folder).feed_actions(), as_of
    )


def weekly_retention(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Compute retention by weekly cohort and week offset, over all complete weeks."""
    return retention.weekly_retention(TableReader(spark, folder).feed_actions(), as_of)
