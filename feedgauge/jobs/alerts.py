"""Alert jobs: the 15-minute run, catch-up after downtime, replay with a cooldown, and rule-based alerts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit

from feedgauge.functions.periods import (
    BUCKET,
    DatetimeLike,
    Period,
    closed_buckets,
    shift,
    format_utc_timestamp,
)
from feedgauge.operators.anomalies import (
    DEFAULT_BASELINE,
    CHECK_KEY,
    DEFAULT_SIGMAS,
    find_anomalous_series_at_slots,
    filter_anomalous_series,
    evaluate_latest_points,
    build_recent_series,
)
from feedgauge.operators.cooldown import (
    DEFAULT_COOLDOWN,
    replay_alert_runs,
    with_cooldown,
)
from feedgauge.operators.events import union_events, get_time_span, filter_to_period
from feedgauge.operators.replay import ALERT_RUN, successful_attempts
from feedgauge.operators.reports import (
    ALERT_TEMPLATE,
    alert_messages,
    chart_point_columns,
    with_display_names,
)
from feedgauge.operators.rules import rule_driven_alerts, unusable_rules
from feedgauge.operators.series import SERIES_KEY, alert_series, count_by_bucket
from feedgauge.scratch import checkpoint
from feedgauge.sinks.publications import (
    CHARTS,
    OUTBOX,
    RUN,
    replace_run,
    replace_runs,
    run_id_at,
    run_id_of,
)
from feedgauge.sinks.store import TableStore, Table
from feedgauge.sources.schemas import (
    ALERT_RULES,
    JOB_RUNS,
    conform_feed_actions,
    conform_message_actions,
    conform_to_schema,
)

log = logging.getLogger(__name__)

# Metric values and baseline statistics for each alert message in the outbox.
ALERTS = Table(
    "alerts",
    {
        **RUN,
        "message_key": "string",
        "slot": "timestamp",
        "source": "string",
        "metric": "string",
        "bucket": "timestamp",
        "value": "double",
        "mean": "double",
        "deviation_pct": "double",
        "dashboard_url": "string",
    },
    tuple(RUN),
)
RULE_ALERTS = Table(
    "rule_alerts",
    {
        "rule_id": "bigint",
        "bucket": "timestamp",
        "value": "double",
        "mean": "double",
        "channel": "string",
        "dashboard_url": "string",
    },
)
REJECTED_RULES = Table("unusable_rules", {**ALERT_RULES, "reason": "string"})

ALERT_COOLDOWN = "alert_cooldown"
# All alerts from the latest cooldown replay, including suppressed ones.
COOLDOWN_LOG = Table(
    "cooldown_log",
    {
        "run_at": "timestamp",
        "source": "string",
        "metric": "string",
        "bucket": "timestamp",
        "value": "double",
        "is_sent": "boolean",
        "last_sent_at": "timestamp",
    },
)


@dataclass(frozen=True)
class AlertSettings:
    """Settings for alert routing, message formatting and detection sensitivity."""

    channel: str
    dashboard_url: str | None = None
    sigmas: float = DEFAULT_SIGMAS
    baseline: timedelta = DEFAULT_BASELINE
    template: str = ALERT_TEMPLATE
    display_names: Mapping[str, str] | None = None


def run_alerts(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    as_of: DatetimeLike,
    settings: AlertSettings,
) -> DataFrame:
    """Check the latest bucket of the six metrics for anomalies and publish a message and a chart per alert.

    Returns the published alerts, read back from the store.
    """
    events = union_events(conform_feed_actions(feed), conform_message_actions(messages))
    return run_alerts_on_series(
        build_recent_series(events, as_of, settings.baseline), output, as_of, settings
    )


def run_alerts_on_series(
    series: DataFrame, output: str, as_of: DatetimeLike, settings: AlertSettings
) -> DataFrame:
    """Like `run_alerts`, but on precomputed series such as the stored bucket metrics. No events are read."""
    period = closed_buckets(as_of, settings.baseline)
    run_id = run_id_at(period.end)
    anomalous_series = checkpoint(
        filter_anomalous_series(
            series.where(period.holds("bucket")), sigmas=settings.sigmas
        )
    )
    tagged_series = anomalous_series.withColumns(
        {"run_id": lit(run_id), "slot": lit(period.end)}
    )
    store = TableStore(series.sparkSession, output)
    with store.revision():
        replace_run(
            store, ALERT_RUN, run_id, build_alert_outputs(tagged_series, settings)
        )
    return read_published_alerts(store, job=[ALERT_RUN], run_id=[run_id])


def catch_up_alerts(
    feed: DataFrame,
    messages: DataFrame,
    job_runs: DataFrame,
    output: str,
    settings: AlertSettings,
) -> DataFrame:
    """Publish alerts for the 15-minute slots with no successful logged run, each under the missed run's id.

    Only the bucket ending at a missed slot is checked, since earlier buckets had their own runs. Existing output for a
    missed run is overwritten even if the run no longer has an alert, so a rerun gives the same result as a fresh run.
    """
    events = union_events(conform_feed_actions(feed), conform_message_actions(messages))
    logged_runs = conform_to_schema(job_runs, JOB_RUNS, "job_runs").where(
        col("job") == ALERT_RUN
    )
    span = get_time_span(logged_runs, "scheduled_at")
    counts = checkpoint(
        count_by_bucket(
            filter_to_period(events, Period(span.start - settings.baseline, span.end))
        )
    )
    successful_slots = successful_attempts(logged_runs, ALERT_RUN).select(
        col("scheduled_at").alias("slot")
    )
    missed_slots = (
        counts.select("source", shift("bucket", BUCKET).alias("slot"))
        .where(span.holds("slot"))
        .join(successful_slots, "slot", "left_anti")
    )
    anomalous_series = checkpoint(
        find_anomalous_series_at_slots(
            missed_slots,
            lambda df: df.join(counts, ["source", "bucket"]),
            settings.sigmas,
            settings.baseline,
        )
    )
    outputs = build_alert_outputs(
        anomalous_series.withColumn("run_id", run_id_of("slot")), settings
    )
    store = TableStore(feed.sparkSession, output)
    with store.revision():
        existing_alerts = (
            store.read(ALERTS, job=[ALERT_RUN])
            .where(span.holds("slot"))
            .join(successful_slots, "slot", "left_anti")
        )
        replace_runs(store, ALERT_RUN, _collect_run_ids(existing_alerts), outputs)
    return read_published_alerts(store, job=[ALERT_RUN]).join(
        missed_slots, ["source", "slot"], "left_semi"
    )


def run_alerts_with_cooldown(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    settings: AlertSettings,
    cooldown: timedelta = DEFAULT_COOLDOWN,
) -> DataFrame:
    """Replay every 15-minute run over the full history, publishing at most one alert per series per `cooldown`.

    Returns the log of all alerts, both sent and suppressed. A rerun overwrites all of this job's messages.
    """
    counts = count_by_bucket(
        union_events(conform_feed_actions(feed), conform_message_actions(messages))
    )
    candidate_alerts = replay_alert_runs(
        alert_series(counts), settings.sigmas, settings.baseline
    )
    alert_log = checkpoint(with_cooldown(candidate_alerts, cooldown))
    outbox_messages = alert_messages(
        alert_log.where("is_sent"), settings.dashboard_url, settings.template
    ).withColumns(
        {
            "run_id": run_id_of("slot"),
            "channel": lit(settings.channel),
            "message_key": _message_key(),
        }
    )
    store = TableStore(feed.sparkSession, output)
    with store.revision():
        replace_runs(
            store,
            ALERT_COOLDOWN,
            _collect_run_ids(store.read(OUTBOX, job=[ALERT_COOLDOWN])),
            {OUTBOX: outbox_messages},
        )
        store.write(COOLDOWN_LOG, alert_log.withColumnRenamed("slot", "run_at"))
    return store.read(COOLDOWN_LOG)


def run_alert_rules(
    feed: DataFrame, messages: DataFrame, rules: DataFrame, output: str
) -> DataFrame:
    """Evaluate alert rules over the full history, store the alerts and any rejected rules, and return the alerts."""
    series = alert_series(
        count_by_bucket(
            union_events(conform_feed_actions(feed), conform_message_actions(messages))
        )
    )
    rules = conform_to_schema(rules, ALERT_RULES, "alert_rules")
    store = TableStore(feed.sparkSession, output)
    with store.revision():
        store.write(REJECTED_RULES, unusable_rules(rules))
        store.write(RULE_ALERTS, rule_driven_alerts(series, rules))
    for reason, rejected_count in (
        store.read(REJECTED_RULES).groupBy("reason").count().collect()
    ):
        log.warning(
            "skipped %d alert rules, listed in table %s: %s",
            rejected_count,
            REJECTED_RULES.name,
            reason,
        )
    return store.read(RULE_ALERTS)


def build_alert_outputs(
    anomalous_series: DataFrame, settings: AlertSettings
) -> dict[Table, DataFrame]:
    """Build the rows for each output table from anomalous series points, which must include `run_id` and `slot`."""
    message_key = _message_key()
    evaluated_points = evaluate_latest_points(
        anomalous_series, ("run_id", *CHECK_KEY), settings.sigmas
    )
    alerts = alert_messages(
        evaluated_points, settings.dashboard_url, settings.template
    ).withColumn("message_key", message_key)
    chart_points = anomalous_series.select(
        "run_id",
        *chart_point_columns(
            message_key, "metric", format_utc_timestamp("bucket"), "value"
        )
    )
    return {
        ALERTS: alerts,
        OUTBOX: alerts.withColumn("channel", lit(settings.channel)),
        CHARTS: with_display_names(chart_points, settings.display_names),
    }


def read_published_alerts(
    store: TableStore, **partition_filters: list[str]
) -> DataFrame:
    """Read the stored alerts for the selected runs, joined with their message `text` and `chart_points` count."""
    join_keys = [*RUN, "message_key"]
    grouped_charts = store.read(CHARTS, **partition_filters).groupBy(
        *RUN, col("chart").alias("message_key")
    )
    return (
        store.read(ALERTS, **partition_filters)
        .join(store.read(OUTBOX, **partition_filters), join_keys)
        .join(grouped_charts.agg(count("*").alias("chart_points")), join_keys)
    )


def _message_key() -> Column:
    return concat_ws("/", *SERIES_KEY, format_utc_timestamp("slot"))


def _collect_run_ids(published: DataFrame) -> list[str]:
    """Collect the distinct run ids to the driver. There is at most one per 15-minute slot that had an alert."""
    return [run_id for (run_id,) in published.select("run_id").distinct().collect()]
