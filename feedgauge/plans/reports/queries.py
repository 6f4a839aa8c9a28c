"""Named queries that run a publishing job and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.functions.periods import DatetimeLike
from feedgauge.jobs.alerts import catch_up_alerts, run_alerts, run_alerts_with_cooldown
from feedgauge.jobs.app_report import backfill_messenger_charts, run_app_report
from feedgauge.jobs.chart_export import export_charts
from feedgauge.plans.defaults import (
    ALERT_RUN_DUE,
    ALERT_SETTINGS,
    AS_OF,
    DASHBOARD_URL,
    FEED_REPORT_DUE,
    REPORT_CHANNEL,
    load_event_tables,
    resolve_output_folder,
)
from feedgauge.sources.tables import TableReader


def app_report(
    spark: SparkSession,
    folder: str,
    as_of: DatetimeLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the messenger activity, retention and audience ratio charts."""
    return run_app_report(
        *load_event_tables(spark, folder), resolve_output_folder(spark, output), as_of
    )


def alert_run(
    spark: SparkSession,
    folder: str,
    as_of: DatetimeLike = ALERT_RUN_DUE,
    output: str | None = None,
) -> DataFrame:
    """Run one anomaly check on the six metrics, and publish a message and a chart for each alert."""
    output = resolve_output_folder(spark, output)
    published = run_alerts(
        *load_event_tables(spark, folder), output, as_of, ALERT_SETTINGS
    )
    has_link = col("text").contains(DASHBOARD_URL).alias("has_link")
    return published.select(
        "source",
        "metric",
        "bucket",
        "value",
        "deviation_pct",
        "chart_points",
        has_link,
        "text",
    )


def alert_catch_up(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill alerts for runs that failed or never started."""
    job_runs = TableReader(spark, folder).job_runs()
    output = resolve_output_folder(spark, output)
    published = catch_up_alerts(
        *load_event_tables(spark, folder), job_runs, output, ALERT_SETTINGS
    )
    return published.select("slot", "source", "metric", "bucket", "value", "mean")


def write_chart_data(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the messenger chart for every logged app report run."""
    tables = TableReader(spark, folder)
    return backfill_messenger_charts(
        tables.message_actions(),
        tables.job_runs(),
        resolve_output_folder(spark, output),
    )


def alert_cooldown(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish alerts for the full history, suppressing repeats with a one-hour cooldown per metric."""
    return run_alerts_with_cooldown(
        *load_event_tables(spark, folder),
        resolve_output_folder(spark, output),
        ALERT_SETTINGS
    )


def chart_export(
    spark: SparkSession,
    folder: str,
    as_of: DatetimeLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export all charts with titles and display names to a standalone Parquet file, and return its catalog."""
    return export_charts(
        *load_event_tables(spark, folder), resolve_output_folder(spark, output), as_of
    )
