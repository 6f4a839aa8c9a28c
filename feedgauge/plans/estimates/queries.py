"""Named queries for sketch-based estimates and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DatetimeLike, last_complete_days
from feedgauge.jobs.sketch_rollup import store_audience_sketches, read_weekly_reach
from feedgauge.models import (
    clusters,
    incident_risk,
    joint_score,
    seasonality,
    user_return,
)
from feedgauge.operators import sketches
from feedgauge.plans.defaults import (
    AS_OF,
    TRAINED_UNTIL,
    load_all_events,
    load_event_tables,
    resolve_output_folder,
)
from feedgauge.sinks.store import TableStore
from feedgauge.sources.tables import TableReader


def approx_bucket_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per 15-minute bucket and per trailing 24-hour window."""
    return sketches.approx_bucket_audiences(load_all_events(spark, folder))


def audience_sketch_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store daily audience sketches, then estimate weekly reach and overlap per country from them."""
    store = TableStore(spark, resolve_output_folder(spark, output))
    store_audience_sketches(
        store, *load_event_tables(spark, folder), TableReader(spark, folder).app_users()
    )
    return read_weekly_reach(store)


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of event arrival delay, per source and day."""
    return sketches.approx_arrival_delay_quantiles(load_all_events(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with more than 0.1% of all feed actions, sent messages or received messages."""
    return sketches.approx_heavy_accounts(*load_event_tables(spark, folder))


def metric_forecast(
    spark: SparkSession, folder: str, as_of: DatetimeLike = TRAINED_UNTIL
) -> DataFrame:
    """Forecast each count series for the next week, with a prediction interval."""
    return seasonality.metric_forecast(load_all_events(spark, folder), as_of)


def incident_impact_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the users, views, likes and messages lost or gained in each labelled incident."""
    return seasonality.incident_impact_estimate(
        load_all_events(spark, folder), TableReader(spark, folder).incident_labels()
    )


def joint_anomaly_score(
    spark: SparkSession, folder: str, as_of: DatetimeLike = TRAINED_UNTIL
) -> DataFrame:
    """Compute a multivariate anomaly score over the five count metrics for each bucket after the training period."""
    return joint_score.joint_anomaly_score(load_all_events(spark, folder), as_of)


def incident_classifier(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Predict the probability of an incident in each bucket of the last two weeks."""
    labels = TableReader(spark, folder).incident_labels()
    return incident_risk.incident_classifier(
        load_all_events(spark, folder), labels, last_complete_days(as_of, 14)
    )


def user_return_model(
    spark: SparkSession, folder: str, as_of: DatetimeLike = TRAINED_UNTIL
) -> DataFrame:
    """Predict each feed user's probability of returning within a week."""
    return user_return.user_return_model(
        load_all_events(spark, folder), TableReader(spark, folder).app_users(), as_of
    )


def usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group users into five clusters by feed and messenger usage."""
    return clusters.usage_clusters(load_all_events(spark, folder))
