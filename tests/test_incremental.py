"""Test that incremental loads are idempotent and tolerate crashes and out-of-order deliveries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.jobs import archive, cohort_upserts, metric_upserts
from feedgauge.jobs.alerts import AlertSettings, run_alerts, run_alerts_on_series
from feedgauge.jobs.deliveries import split_into_deliveries
from feedgauge.jobs.loading import FEED_EXPORT, append_new_lines
from feedgauge.operators.daily import feed_daily_metrics
from feedgauge.plans.catalog import load_sql_definitions
from feedgauge.plans.defaults import (
    DAILY_CUTOFFS,
    QUARTER_HOUR_CUTOFFS,
    load_event_tables,
)
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import EXPORT_LINES
from tests.building import (
    make_burst,
    make_feed_df,
    make_df,
    make_message_df,
    make_steady_traffic,
    write_tables,
)
from tests.comparing import assert_matches_sql, rows_of, sorted_rows
from tests.crashing import crash_after_writes

FEED_ROWS = [
    (9, "view", "2023-12-01 10:00"),
    (1, "view", "2024-01-13 10:00"),
    (1, "like", "2024-01-14 10:58"),
    (
        1,
        "view",
        "2024-01-13 10:01",
        "2024-01-16 10:15",
    ),  # same user and bucket, arriving days late
    (
        1,
        "view",
        "2024-01-10 10:00",
        "2024-01-16 10:30",
    ),  # moves the user to an earlier cohort
    (2, "view", "2024-01-16 10:20", "2024-01-16 10:58"),
    (None, "like", "2024-01-13 10:00", "2024-01-17"),
    (3, "view", None, "2024-01-15"),
]
MESSAGE_ROWS = [
    (1, 2, "2024-01-12 09:00"),
    (None, 2, "2024-01-12 09:00", "2024-01-16 10:40"),
    (2, None, "2024-01-17"),
]

# name: (job, whether it takes messages, delivery cutoffs, result reader)
JOBS = {
    "event_archive_by_day": (
        archive.archive_delivery,
        True,
        DAILY_CUTOFFS,
        archive.manifest,
    ),
    "daily_metrics_upsert": (
        metric_upserts.upsert_daily_metrics,
        True,
        DAILY_CUTOFFS,
        metric_upserts.DAILY_METRICS.read,
    ),
    "bucket_metrics_upsert": (
        metric_upserts.upsert_bucket_metrics,
        True,
        QUARTER_HOUR_CUTOFFS,
        metric_upserts.stored_series,
    ),
    "first_seen_day_upsert": (
        cohort_upserts.upsert_feed_users,
        False,
        DAILY_CUTOFFS,
        cohort_upserts.read_feed_users,
    ),
    "cohort_activity_upsert": (
        cohort_upserts.upsert_cohort_activity,
        False,
        DAILY_CUTOFFS,
        lambda store: store.read(cohort_upserts.COHORT_ACTIVITY),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("late"),
        feed_actions=FEED_ROWS * 2,
        message_actions=MESSAGE_ROWS,
    )


@pytest.mark.parametrize("name", JOBS)
def test_jobs_tolerate_crashes_replays_and_out_of_order_deliveries(
    spark, folder, output, name
):
    job, takes_messages, cutoffs, read_result = JOBS[name]
    events = load_event_tables(spark, folder)[: 1 + takes_messages]
    first, second, third, fourth = split_into_deliveries(cutoffs)
    job(TableStore(spark, output), first, *events)
    with crash_after_writes(1):
        job(TableStore(spark, output), second, *events)
    for delivery in (third, second, second, fourth, first):
        job(TableStore(spark, output), delivery, *events)
    assert_matches_sql(
        read_result(TableStore(spark, output)), load_sql_definitions()[name], folder
    )


@pytest.mark.parametrize("name", list(JOBS)[1:])
def test_compaction_preserves_results(spark, folder, output, monkeypatch, name):
    monkeypatch.setattr("feedgauge.sinks.store.MOST_PIECES", 2)
    job, takes_messages, cutoffs, read_result = JOBS[name]
    store = TableStore(spark, output)
    for delivery in split_into_deliveries(cutoffs):
        job(store, delivery, *load_event_tables(spark, folder)[: 1 + takes_messages])
    assert store.holds("compaction")
    assert_matches_sql(read_result(store), load_sql_definitions()[name], folder)


def test_single_user_delivery_writes_only_that_user(spark, output):
    feed = make_feed_df(
        spark,
        [*make_burst("2024-01-01", "view", users=500), (100, "view", "2024-01-03")],
    )
    for delivery in split_into_deliveries(["2024-01-02"]):
        cohort_upserts.upsert_feed_users(TableStore(spark, output), delivery, feed)
        cohort_upserts.upsert_cohort_activity(TableStore(spark, output), delivery, feed)
    for table in (cohort_upserts.FEED_USERS, cohort_upserts.ACTIVE_DAYS):
        assert [
            pq.read_table(path).num_rows
            for path in sorted(Path(output, table.name).iterdir())
        ] == [500, 1]


def test_unchanged_month_partitions_are_not_rewritten(spark, folder, output):
    for delivery in split_into_deliveries(["2024-01-14"]):
        metric_upserts.upsert_daily_metrics(
            TableStore(spark, output), delivery, *load_event_tables(spark, folder)
        )
    revisions = [
        path.parent.name for path in Path(output).glob("daily_metrics/*/revision=*")
    ]
    assert sorted(revisions) == ["month=2023-12", "month=2024-01", "month=2024-01"]


def test_alerts_from_stored_buckets_match_alerts_from_events(spark, output):
    feed = make_feed_df(
        spark,
        make_steady_traffic("2024-01-14", 250, "view")
        + make_burst("2024-01-16 10:31", "view"),
    )
    store = TableStore(spark, output)
    run_args = (output, "2024-01-16 10:45", AlertSettings("on-call"))
    metric_upserts.upsert_bucket_metrics(
        store, *split_into_deliveries([]), feed, make_message_df(spark)
    )
    from_events = sorted_rows(run_alerts(feed, make_message_df(spark), *run_args))
    assert (
        sorted_rows(
            run_alerts_on_series(metric_upserts.stored_series(store), *run_args)
        )
        == from_events
        != []
    )


def test_archive_preserves_all_rows_and_supports_partition_pruning(
    spark, folder, output
):
    store, (feed, messages) = TableStore(spark, output), load_event_tables(
        spark, folder
    )
    archive.archive_delivery(store, *split_into_deliveries([]), feed, messages)
    quarantined = store.read(archive.QUARANTINE).select(feed.columns)
    assert sorted_rows(
        archive.read_archived_feed(store).select(feed.columns).union(quarantined)
    ) == sorted_rows(feed)
    assert sorted_rows(
        archive.read_archived_messages(store).select(messages.columns)
    ) == sorted_rows(messages)

    (old_file,) = Path(output).glob(
        "archive/source=feed/event_day=2023-12-01/*/*.parquet"
    )
    old_file.write_text("corrupted on purpose, so that reading this day would fail")
    last_week_metrics = feed_daily_metrics(
        archive.read_archived_feed(store), "2024-01-16"
    )
    assert rows_of(last_week_metrics) == rows_of(feed_daily_metrics(feed, "2024-01-16"))


def test_overlapping_loads_deduplicate_lines(spark, output):
    def make_lines_df(*ids):
        payloads = {
            line_id: (
                "junk" if line_id % 2 else f"1\tview\t2024-01-1{line_id % 4} 00:00:00"
            )
            for line_id in ids
        }
        return make_df(
            spark,
            EXPORT_LINES,
            [(line_id, payloads[line_id], "2024-01-20") for line_id in ids],
        )

    store = TableStore(spark, output)
    append_new_lines(store, FEED_EXPORT, make_lines_df(0, 1, 1, 2, 2))
    with crash_after_writes(1):
        append_new_lines(store, FEED_EXPORT, make_lines_df(1, 2, 3, 4))
    for _ in range(2):
        append_new_lines(store, FEED_EXPORT, make_lines_df(1, 2, 3, 4))
    assert sorted_rows(store.read(FEED_EXPORT.events).select("line_id")) == [
        (0,),
        (2,),
        (4,),
    ]
    quarantined = store.read(FEED_EXPORT.quarantine).drop("arrived_at")
    assert sorted_rows(quarantined) == [
        (1, "junk", "bad_shape", 0),
        (3, "junk", "bad_shape", 0),
    ]

    for old_file in Path(output, FEED_EXPORT.quarantine.name).rglob("*.parquet"):
        old_file.write_text(
            "corrupted on purpose, so that opening the earlier quarantine would fail"
        )
    append_new_lines(store, FEED_EXPORT, make_lines_df(2**30 + 1))
    assert rows_of(
        store.read(FEED_EXPORT.quarantine, id_range=[2**10]).select("line_id")
    ) == [(2**30 + 1,)]
