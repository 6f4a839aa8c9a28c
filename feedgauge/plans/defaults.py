"""Default run times and shared helpers for named queries."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs.alerts import AlertSettings
from feedgauge.operators.events import union_events
from feedgauge.scratch import new_scratch_path
from feedgauge.sources.tables import TableReader

# The date is fixed so that named queries are reproducible. All times are UTC.
AS_OF = "2024-01-16 10:59"
FEED_REPORT_DUE = "2024-01-16 10:58"
ALERT_RUN_DUE = "2024-01-16 10:45"
TRAINED_UNTIL = "2024-01-09"
DAILY_CUTOFFS = ("2024-01-14 10:58", "2024-01-15 10:58", "2024-01-16 10:58")
QUARTER_HOUR_CUTOFFS = ("2024-01-16 10:15", "2024-01-16 10:30", "2024-01-16 10:45")

REPORT_CHANNEL = "product-reports"
DASHBOARD_URL = "https://dashboards.example.com/feed"
ALERT_SETTINGS = AlertSettings("on-call", DASHBOARD_URL)


def load_event_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the feed and messenger event tables from `folder`."""
    reader = TableReader(spark, folder)
    return reader.feed_actions(), reader.message_actions()


def load_all_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load both event tables and union them into one DataFrame with a `source` column."""
    return union_events(*load_event_tables(spark, folder))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new path in the shared scratch space."""
    return output or new_scratch_path(spark, "output")
