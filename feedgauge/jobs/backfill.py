"""Recompute point-in-time metrics for the logged runs of a daily report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedgauge.functions.periods import Period, format_utc_timestamp, last_complete_days
from feedgauge.operators.events import filter_to_period
from feedgauge.operators.measures import MetricSpec
from feedgauge.operators.replay import daily_metrics_as_run, winning_attempts
from feedgauge.sinks.publications import run_id_at, run_id_of
from feedgauge.sources.schemas import JOB_RUNS, conform_to_schema, require_arrival_times


def replay_logged_runs(
    events: DataFrame, job_runs: DataFrame, job: str, measures: MetricSpec, days: int
) -> tuple[list[str], DataFrame]:
    """Return the ids of a job's successful runs and the daily metrics as of each run, tagged with its `run_id`.

    Only the date range covered by those runs is read, so filter `job_runs` to limit the scope of a backfill.
    """
    require_arrival_times(events)
    last_successful_attempts = winning_attempts(
        conform_to_schema(job_runs, JOB_RUNS, "job_runs"), job
    )
    scheduled_times = sorted(
        scheduled_at
        for (scheduled_at,) in last_successful_attempts.select(
            format_utc_timestamp("scheduled_at")
        ).collect()
    )
    if scheduled_times:
        events = filter_to_period(
            events,
            Period(
                last_complete_days(scheduled_times[0], days).start,
                last_complete_days(scheduled_times[-1], days).end,
            ),
        )
    else:
        events = events.where(lit(False))
    metrics = daily_metrics_as_run(events, last_successful_attempts, measures, days)
    return [
        run_id_at(scheduled_at) for scheduled_at in scheduled_times
    ], metrics.withColumn("run_id", run_id_of("scheduled_at"))
