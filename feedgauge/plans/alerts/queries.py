"""Named queries for anomaly detection, root cause analysis and alert tuning."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DatetimeLike
from feedgauge.jobs.alerts import run_alert_rules
from feedgauge.operators import (
    anomalies,
    baselines,
    detectors,
    explanations,
    incidents,
    profiles,
    reports,
)
from feedgauge.operators.events import union_events
from feedgauge.operators.series import alert_series, count_by_bucket, count_series
from feedgauge.plans.defaults import (
    AS_OF,
    DASHBOARD_URL,
    load_all_events,
    load_event_tables,
    resolve_output_folder,
)
from feedgauge.scratch import checkpoint
from feedgauge.sources.tables import TableReader


def feed_anomalies(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Run the sigma test on the latest bucket of the four feed metrics."""
    return anomalies.current_anomalies(
        union_events(feed=TableReader(spark, folder).feed_actions()), as_of
    )


def messenger_anomalies(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Run the sigma test on the latest bucket of the two messenger metrics."""
    return anomalies.current_anomalies(
        union_events(messages=TableReader(spark, folder).message_actions()), as_of
    )


def alert_messages(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the messages that an alert run would send, without publishing them."""
    detection_results = anomalies.current_anomalies(
        load_all_events(spark, folder), as_of
    )
    return reports.alert_messages(detection_results, DASHBOARD_URL).select(
        "source", "metric", "bucket", "text"
    )


def alert_context_series(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the last 24 hours of each metric that triggers an alert."""
    return anomalies.filter_anomalous_series(_load_recent_series(spark, folder, as_of))


def series_baseline(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return each data point from the last 24 hours with its metric's mean and sigma band."""
    return profiles.series_baseline(_load_recent_series(spark, folder, as_of))


def metric_histogram(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Compute a ten-bin histogram of each metric over the last 24 hours."""
    return profiles.metric_histogram(_load_recent_series(spark, folder, as_of))


def series_preview(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the first five and last ten data points of each metric over the last 24 hours."""
    return profiles.series_preview(_load_recent_series(spark, folder, as_of))


def rolling_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Test every historical bucket against its trailing 24-hour baseline."""
    return anomalies.rolling_anomalies(alert_series(_load_bucket_counts(spark, folder)))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each source's consecutive alerts into episodes."""
    return anomalies.alert_episodes(rolling_anomalies(spark, folder))


def rule_driven_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate each rule in the rules table over the full history and return its alerts."""
    rules = TableReader(spark, folder).alert_rules()
    return run_alert_rules(
        *load_event_tables(spark, folder), rules, resolve_output_folder(spark, output)
    )


def segment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies within each combination of platform, country and city."""
    return anomalies.segment_anomalies(
        load_all_events(spark, folder), TableReader(spark, folder).app_users()
    )


def anomaly_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each count metric alert by platform and by country."""
    return explanations.anomaly_drivers(
        load_all_events(spark, folder), TableReader(spark, folder).app_users()
    )


def anomaly_root_cause_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the smallest set of user segments that explains each alert."""
    return explanations.anomaly_root_cause_search(
        load_all_events(spark, folder), TableReader(spark, folder).app_users()
    )


def silent_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods with no events, per source and platform."""
    return detectors.find_silent_periods(
        load_all_events(spark, folder), TableReader(spark, folder).app_users()
    )


def seasonal_anomalies(
    spark: SparkSession, folder: str, as_of: DatetimeLike = AS_OF
) -> DataFrame:
    """Test four weeks of buckets, each against the same time of day in the preceding two weeks."""
    return detectors.seasonal_anomalies(load_all_events(spark, folder), as_of)


def quartile_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Test every bucket against the interquartile range (IQR) fences of its trailing 24 hours."""
    return detectors.quartile_anomalies(
        count_series(_load_bucket_counts(spark, folder))
    )


def detector_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each sigma threshold and baseline length against the labelled incidents."""
    return incidents.detector_backtest(
        alert_series(_load_bucket_counts(spark, folder)),
        TableReader(spark, folder).incident_labels(),
    )


def incident_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time to detect each labelled incident, in minutes, for the sigma and quartile tests."""
    counts = checkpoint(_load_bucket_counts(spark, folder))
    results_by_detector = {
        "sigma": anomalies.rolling_anomalies(alert_series(counts)),
        "quartile": detectors.quartile_anomalies(count_series(counts)),
    }
    return incidents.incident_detection_delay(
        results_by_detector, TableReader(spark, folder).incident_labels()
    )


def clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each metric's expected range per hour of day, removing outliers by sigma clipping."""
    return baselines.sigma_clipped_baseline(
        alert_series(_load_bucket_counts(spark, folder))
    )


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each count series into a daily level, a time-of-day effect and a residual."""
    return baselines.seasonal_decomposition(
        count_series(_load_bucket_counts(spark, folder))
    )


def metric_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Split each country's daily feed metrics into periods of constant level."""
    reader = TableReader(spark, folder)
    return baselines.metric_level_shifts(reader.feed_actions(), reader.app_users())


def _load_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_bucket(load_all_events(spark, folder))


def _load_recent_series(
    spark: SparkSession, folder: str, as_of: DatetimeLike
) -> DataFrame:
    return anomalies.build_recent_series(load_all_events(spark, folder), as_of)
