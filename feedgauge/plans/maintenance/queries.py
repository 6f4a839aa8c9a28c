"""Named queries that read, load, audit and incrementally maintain tables.

Incremental queries process events in batches, split by arrival time at `cutoffs`, and return the stored table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import DatetimeLike
from feedgauge.jobs import archive, cohort_upserts, metric_upserts
from feedgauge.jobs.deliveries import split_into_deliveries
from feedgauge.jobs.loading import FEED_EXPORT, MESSAGE_EXPORT, load_export
from feedgauge.operators import quality
from feedgauge.plans.defaults import (
    DAILY_CUTOFFS,
    QUARTER_HOUR_CUTOFFS,
    load_all_events,
    load_event_tables,
    resolve_output_folder,
)
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from feedgauge.sources.tables import TableReader


def scan_feed_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the feed events, and select the columns of the public schema."""
    return TableReader(spark, folder).feed_actions().select(*FEED_ACTIONS)


def scan_message_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the messenger events, and select the columns of the public schema."""
    return TableReader(spark, folder).message_actions().select(*MESSAGE_ACTIONS)


def load_feed_actions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the tab-separated feed export and return each line's status."""
    return load_export(
        spark,
        FEED_EXPORT,
        TableReader(spark, folder).path("feed_lines"),
        resolve_output_folder(spark, output),
    )


def load_message_actions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the JSON message export and return each line's status."""
    export_path = TableReader(spark, folder).path("message_lines")
    return load_export(
        spark, MESSAGE_EXPORT, export_path, resolve_output_folder(spark, output)
    )


def event_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues in each day's incoming events."""
    return quality.event_quality_audit(
        load_all_events(spark, folder), TableReader(spark, folder).app_users()
    )


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's feed metrics as reported the next morning with their final values."""
    return quality.report_restatements(TableReader(spark, folder).feed_actions())


def event_archive_by_day(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[DatetimeLike] = DAILY_CUTOFFS,
) -> DataFrame:
    """Archive both event tables by day and return the archive manifest."""
    return archive.manifest(
        _run_incremental_job(
            archive.archive_delivery, load_event_tables(spark, folder), output, cutoffs
        )
    )


def daily_metrics_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[DatetimeLike] = DAILY_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert the daily feed and messenger metrics."""
    store = _run_incremental_job(
        metric_upserts.upsert_daily_metrics,
        load_event_tables(spark, folder),
        output,
        cutoffs,
    )
    return metric_upserts.DAILY_METRICS.read(store)


def bucket_metrics_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[DatetimeLike] = QUARTER_HOUR_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert the six 15-minute series."""
    store = _run_incremental_job(
        metric_upserts.upsert_bucket_metrics,
        load_event_tables(spark, folder),
        output,
        cutoffs,
    )
    return metric_upserts.stored_series(store)


def first_seen_day_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[DatetimeLike] = DAILY_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert each feed user's first and last active day."""
    store = _run_incremental_job(
        cohort_upserts.upsert_feed_users,
        [TableReader(spark, folder).feed_actions()],
        output,
        cutoffs,
    )
    return cohort_upserts.read_feed_users(store)


def cohort_activity_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: Sequence[DatetimeLike] = DAILY_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert cohort activity for the full history."""
    store = _run_incremental_job(
        cohort_upserts.upsert_cohort_activity,
        [TableReader(spark, folder).feed_actions()],
        output,
        cutoffs,
    )
    return store.read(cohort_upserts.COHORT_ACTIVITY)


def _run_incremental_job(
    job: Callable,
    event_tables: Sequence[DataFrame],
    output: str | None,
    cutoffs: Sequence[DatetimeLike],
) -> TableStore:
    spark = event_tables[0].sparkSession
    store = TableStore(spark, resolve_output_folder(spark, output))
    for delivery in split_into_deliveries(cutoffs):
        job(store, delivery, *event_tables)
    return store
