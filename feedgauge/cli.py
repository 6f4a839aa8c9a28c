"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import as_utc, last_complete_days
from feedgauge.jobs import (
    alerts,
    app_report,
    archive,
    cohort_upserts,
    feed_report,
    from_database,
    loading,
    metric_upserts,
)
from feedgauge.jobs.chart_export import export_charts
from feedgauge.jobs.deliveries import Delivery
from feedgauge.jobs.sketch_rollup import store_audience_sketches
from feedgauge.operators.anomalies import DEFAULT_SIGMAS
from feedgauge.operators.events import filter_to_period
from feedgauge.plans.catalog import get_named_queries
from feedgauge.session import build_session
from feedgauge.sinks.publications import copy_for_plain_readers
from feedgauge.sinks.store import TableStore
from feedgauge.sources.database import EventDatabase
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import TableReader
from feedgauge.streaming import closed_buckets, inbox, ingest, live_metrics, new_users
from feedgauge.streaming.alert_service import start_alert_service
from feedgauge.streaming.runner import await_queries

Arguments = argparse.Namespace

_EXPORTS = {"feed": loading.FEED_EXPORT, "messages": loading.MESSAGE_EXPORT}
_FEED_DELIVERY_JOBS = {
    "feed-users": cohort_upserts.upsert_feed_users,
    "cohorts": cohort_upserts.upsert_cohort_activity,
}
_FEED_AND_MESSAGE_DELIVERY_JOBS = {
    "archive": archive.archive_delivery,
    "daily-metrics": metric_upserts.upsert_daily_metrics,
    "bucket-metrics": metric_upserts.upsert_bucket_metrics,
}
_STREAMING_JOBS = {
    "feed-metrics": (live_metrics.start_feed_metrics, ["feed"]),
    "messenger-metrics": (live_metrics.start_messenger_metrics, ["messages"]),
    "segment-metrics": (live_metrics.start_segment_metrics, ["feed", "users"]),
    "audience-ratio": (live_metrics.start_audience_ratio, ["feed", "messages"]),
    "new-users": (new_users.start_new_users, ["feed"]),
    "closed-buckets": (closed_buckets.start_closed_buckets, ["feed", "messages"]),
    "verdicts": (closed_buckets.start_verdicts, ["feed", "messages"]),
}
_REPEATABLE_PAIR_KWARGS = {"nargs": 2, "action": "append", "default": []}
_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder of input tables, or the export's files",
    },
    "--output": {"required": True, "help": "folder of output tables"},
    "--from-archive": {
        "metavar": "FOLDER",
        "help": "take the events from this archive and not from --input",
    },
    "--display-name": {
        **_REPEATABLE_PAIR_KWARGS,
        "metavar": ("SERIES", "NAME"),
        "help": "rename a series of the charts",
    },
    "--as-of": {
        "type": as_utc,
        "help": "the run's time in ISO form, UTC unless it names a zone (default: now)",
    },
    "--channel": {"required": True, "help": "whom messages are addressed to"},
    "--dashboard-url": {"help": "link to add to feed alerts"},
    "--sigmas": {
        "type": float,
        "default": DEFAULT_SIGMAS,
        "help": "width of the band in standard deviations",
    },
    "--every": {
        "help": "keep running, with a batch this often, such as '1 minute' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch takes",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(spark or build_session(f"feedgauge {args.command}"), args)
    except SchemaError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedgauge", description="Product metrics and anomaly alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    io_options = ("--input", "--output")
    stream_options = ("--every", "--files-per-batch")
    batch_options = (*io_options, "--from-archive")
    alert_options = ("--channel", "--dashboard-url", "--sigmas")

    def add_scheduled_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name,
            handler,
            "--output",
            "--from-archive",
            "--as-of",
            "--display-name",
            *options,
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--input", help="folder of input tables")
        source_group.add_argument(
            "--database",
            type=Path,
            metavar="FILE",
            help="JSON settings of the events' SQL database",
        )
        return subparser

    add_scheduled_command("feed-report", _run_feed_report, "--channel")
    add_scheduled_command("app-report", _run_app_report).add_argument(
        "--stored",
        action="store_true",
        help="take retention from the cohorts delivered to --output",
    )
    add_scheduled_command("alert-run", _run_alerts, *alert_options).add_argument(
        "--stored",
        action="store_true",
        help="test the bucket metrics delivered to --output and read no events",
    )
    add_command(
        "alert-cooldown", _run_alert_cooldown, *batch_options, *alert_options
    ).add_argument(
        "--minutes",
        type=int,
        default=60,
        help="how long a metric stays quiet after an alert",
    )
    add_command(
        "chart-export", _run_chart_export, *batch_options, "--as-of", "--display-name"
    ).add_argument(
        "--title",
        **_REPEATABLE_PAIR_KWARGS,
        metavar=("CHART", "TITLE"),
        help="give a chart another title",
    )
    add_command("plain-copy", _run_plain_copy, "--output")
    add_command("alert-catch-up", _run_alert_catch_up, *batch_options, *alert_options)
    add_command("alert-rules", _run_alert_rules, *batch_options)
    add_command(
        "alert-service",
        _run_alert_service,
        *io_options,
        *alert_options,
        *stream_options,
    )
    add_command("backfill", _run_backfill, *batch_options, "--channel")
    add_command("sketch", _run_sketch_rollup, *batch_options, "--as-of").add_argument(
        "--days", type=int, default=7, help="days to summarise"
    )
    add_command("load", _load, *io_options).add_argument("export", choices=_EXPORTS)
    add_command("ingest", _ingest, *io_options, *stream_options).add_argument(
        "export", choices=_EXPORTS
    )
    add_command("stream", _run_stream, *io_options, *stream_options).add_argument(
        "table", choices=_STREAMING_JOBS
    )

    deliver_parser = add_command("deliver", _run_delivery, *io_options)
    deliver_parser.add_argument(
        "table", choices=[*_FEED_AND_MESSAGE_DELIVERY_JOBS, *_FEED_DELIVERY_JOBS]
    )
    deliver_parser.add_argument(
        "--number",
        type=int,
        required=True,
        help="a number that was taken before is ignored",
    )
    deliver_parser.add_argument(
        "--since", type=as_utc, help="take only events that arrived from this time on"
    )
    deliver_parser.add_argument(
        "--until", type=as_utc, help="take only events that arrived before this time"
    )

    query_parser = add_command("query", _run_query, "--input")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:32}{query_fn.__doc__}" for name, query_fn in get_named_queries().items()
    )
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_parser.add_argument(
        "--as-of",
        type=as_utc,
        help="the run's time, if the query has one (default: now)",
    )
    query_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to this new path",
    )
    query_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows to print otherwise",
    )
    return parser


def _run_feed_report(spark: SparkSession, args: Arguments) -> None:
    """Publish yesterday's feed summary and the week's trend."""
    job, events = (
        (from_database, _load_database(spark, args))
        if args.database
        else (feed_report, _read_feed(spark, args))
    )
    _show_result(
        job.run_feed_report(
            events,
            args.output,
            _resolve_as_of(args),
            args.channel,
            display_names=dict(args.display_name),
        )
    )


def _run_app_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the charts of messenger activity, retention and the audience ratio."""
    job, events = (
        (from_database, [_load_database(spark, args)])
        if args.database
        else (app_report, _read_events(spark, args))
    )
    cohorts = (
        TableStore(spark, args.output).read(cohort_upserts.COHORT_ACTIVITY)
        if args.stored
        else None
    )
    _show_result(
        job.run_app_report(
            *events,
            args.output,
            _resolve_as_of(args),
            dict(args.display_name),
            stored_cohorts=cohorts,
        )
    )


def _run_alerts(spark: SparkSession, args: Arguments) -> None:
    """Check the latest bucket of the six metrics for anomalies and publish the alerts."""
    run_args = args.output, _resolve_as_of(args), _build_alert_settings(args)
    if args.stored:
        series = metric_upserts.stored_series(TableStore(spark, args.output))
        published = alerts.run_alerts_on_series(series, *run_args)
    elif args.database:
        published = from_database.run_alerts(_load_database(spark, args), *run_args)
    else:
        published = alerts.run_alerts(*_read_events(spark, args), *run_args)
    _show_result(published.select("message_key", "text"))


def _run_alert_cooldown(spark: SparkSession, args: Arguments) -> None:
    """Publish alerts over the full history, suppressing a metric's repeat alerts during the cooldown."""
    run_args = args.output, _build_alert_settings(args), timedelta(minutes=args.minutes)
    _show_result(
        alerts.run_alerts_with_cooldown(*_read_events(spark, args), *run_args)
        .groupBy("source", "metric", "is_sent")
        .count()
    )


def _run_chart_export(spark: SparkSession, args: Arguments) -> None:
    """Export all charts with titles and display names as one plain Parquet file."""
    _show_result(
        export_charts(
            *_read_events(spark, args),
            args.output,
            _resolve_as_of(args),
            dict(args.title),
            dict(args.display_name),
        )
    )


def _run_plain_copy(spark: SparkSession, args: Arguments) -> None:
    """Copy the current outbox and charts to plain Parquet files for non-Spark consumers."""
    copy_for_plain_readers(TableStore(spark, args.output))


def _run_alert_catch_up(spark: SparkSession, args: Arguments) -> None:
    """Publish alerts for runs that the scheduler log shows as missed."""
    job_runs = TableReader(spark, args.input).job_runs()
    published = alerts.catch_up_alerts(
        *_read_events(spark, args), job_runs, args.output, _build_alert_settings(args)
    )
    _show_result(published.select("message_key", "text"))


def _run_alert_rules(spark: SparkSession, args: Arguments) -> None:
    """Evaluate the alert rules table over the full history."""
    rule_alerts = alerts.run_alert_rules(
        *_read_events(spark, args),
        TableReader(spark, args.input).alert_rules(),
        args.output,
    )
    _show_result(rule_alerts.groupBy("rule_id", "channel").count().orderBy("rule_id"))


def _run_alert_service(spark: SparkSession, args: Arguments) -> None:
    """Publish alerts continuously as event files arrive."""
    streams = _read_stream_inputs(spark, args, ["feed", "messages"])
    await_queries(
        start_alert_service(
            *streams, args.output, _build_alert_settings(args), args.every
        )
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the feed message and the messenger chart for every logged daily run."""
    job_runs = TableReader(spark, args.input).job_runs()
    feed_report.backfill_feed_messages(
        _read_feed(spark, args), job_runs, args.output, args.channel
    )
    app_report.backfill_messenger_charts(
        _read_messages(spark, args), job_runs, args.output
    )


def _run_sketch_rollup(spark: SparkSession, args: Arguments) -> None:
    """Store audience sketches for the most recent complete days."""
    recent_events = (
        filter_to_period(events, last_complete_days(_resolve_as_of(args), args.days))
        for events in _read_events(spark, args)
    )
    store_audience_sketches(
        TableStore(spark, args.output),
        *recent_events,
        TableReader(spark, args.input).app_users(),
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load a raw export into a typed event table and a quarantine table."""
    _show_result(
        loading.load_export(spark, _EXPORTS[args.export], args.input, args.output)
        .groupBy("status")
        .count()
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a raw export continuously as its files arrive."""
    lines = inbox.line_stream(spark, args.input, args.files_per_batch)
    await_queries(
        ingest.start_ingest(lines, _EXPORTS[args.export], args.output, args.every)
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table incrementally as event files arrive."""
    start_job, input_names = _STREAMING_JOBS[args.table]
    await_queries(
        start_job(
            *_read_stream_inputs(spark, args, input_names), args.output, args.every
        )
    )


def _run_delivery(spark: SparkSession, args: Arguments) -> None:
    """Merge one delivery of events into a stored table."""
    store = TableStore(spark, args.output)
    reader = TableReader(spark, args.input)
    delivery = Delivery(args.number, args.since, args.until)
    if args.table in _FEED_DELIVERY_JOBS:
        _FEED_DELIVERY_JOBS[args.table](store, delivery, reader.feed_actions())
    else:
        _FEED_AND_MESSAGE_DELIVERY_JOBS[args.table](
            store, delivery, reader.feed_actions(), reader.message_actions()
        )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Print or save the result of a named query."""
    query = get_named_queries()[args.name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    if args.as_of and not accepts_as_of:
        raise SystemExit(f"{args.name} covers all history and takes no --as-of")
    result = query(
        spark, args.input, **({"as_of": _resolve_as_of(args)} if accepts_as_of else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_result(result, args.show)


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC).replace(second=0, microsecond=0)


def _build_alert_settings(args: Arguments) -> alerts.AlertSettings:
    display_names = dict(getattr(args, "display_name", ()))
    return alerts.AlertSettings(
        args.channel, args.dashboard_url, args.sigmas, display_names=display_names
    )


def _load_database(spark: SparkSession, args: Arguments) -> EventDatabase:
    return EventDatabase(spark, **json.loads(args.database.read_text(encoding="utf-8")))


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.from_archive:
        return archive.read_archived_feed(TableStore(spark, args.from_archive))
    return TableReader(spark, args.input).feed_actions()


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.from_archive:
        return archive.read_archived_messages(TableStore(spark, args.from_archive))
    return TableReader(spark, args.input).message_actions()


def _read_events(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    return _read_feed(spark, args), _read_messages(spark, args)


def _read_stream_inputs(
    spark: SparkSession, args: Arguments, input_names: Sequence[str]
) -> list[DataFrame]:
    reader = TableReader(spark, args.input)
    loaders = {
        "feed": lambda: inbox.feed_stream(
            spark, reader.path("feed_actions"), args.files_per_batch
        ),
        "messages": lambda: inbox.message_stream(
            spark, reader.path("message_actions"), args.files_per_batch
        ),
        "users": reader.app_users,
    }
    return [loaders[name]() for name in input_names]


def _show_result(df: DataFrame, num_rows: int = 200) -> None:
    df.show(num_rows, truncate=False)
