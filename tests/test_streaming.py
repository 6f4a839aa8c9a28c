"""Tests for streaming jobs, using one file per micro-batch with restarts and simulated crashes."""

import os
import random
from collections import Counter
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.jobs.alerts import AlertSettings
from feedgauge.jobs.loading import FEED_EXPORT
from feedgauge.operators.anomalies import rolling_anomalies
from feedgauge.operators.events import union_events
from feedgauge.operators.series import alert_series, count_by_bucket
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import APP_USERS
from feedgauge.streaming import (
    closed_buckets,
    inbox,
    ingest,
    live_metrics,
    new_users,
    runner,
)
from feedgauge.streaming.alert_service import (
    BASELINES_TABLE,
    read_service_alerts,
    start_alert_service,
)
from feedgauge.streaming.runner import get_quarantine_table, await_queries
from tests.building import (
    TABLE_SCHEMAS,
    make_arrow_table,
    make_burst,
    make_feed_df,
    make_df,
    make_steady_traffic,
)
from tests.comparing import assert_same_rows, at, sorted_records, rows_of, sorted_rows
from tests.crashing import crash_after_writes


class FileStreamSource:
    """A test input directory and a stream that reads one file from it per micro-batch."""

    def __init__(self, spark, base_dir, table, read_stream):
        self.folder = base_dir / table
        self.schema = TABLE_SCHEMAS[table]
        self.numbers = count(1)
        self.folder.mkdir()
        self.stream = read_stream(spark, self.folder, files_per_batch=1)

    def add(self, *rows):
        file_number = next(self.numbers)
        path = self.folder / f"{file_number}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), path)
        os.utime(path, (file_number, file_number))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "feed_actions", inbox.feed_stream)


@pytest.fixture
def messages(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "message_actions", inbox.message_stream)


def test_late_events_update_their_bucket_after_crash_recovery(spark, feed, output):
    feed.add(
        (1, "view", "2024-01-01 10:00"),
        (9, "view", "2024-01-02 10:00", "2024-01-01 10:00"),
    )
    await_queries(live_metrics.start_feed_metrics(feed.stream, output))
    feed.add(
        (1, "like", "2024-01-01 10:01", "2024-01-02 10:01"),
        (2, "view", "2024-01-01 10:02", "2024-01-02 10:01"),
        (
            3,
            "view",
            "2024-01-01 10:00",
            "2024-01-02 10:01",
        ),  # Exceeds the allowed lateness by one minute.
        (None, "view", "2024-01-02 09:00", "2024-01-02 10:01"),
        (4, "view", None, "2024-01-02 10:01"),
    )
    with crash_after_writes(1):
        await_queries(live_metrics.start_feed_metrics(feed.stream, output))
    await_queries(live_metrics.start_feed_metrics(feed.stream, output))
    assert sorted_rows(live_metrics.read_feed_metrics(spark, output)) == [
        (at("2024-01-01 10:00"), 2, 1, 2, 0.5),
        (at("2024-01-02 09:00"), 0, 0, 0, None),
        (at("2024-01-02 10:00"), 1, 0, 1, 0.0),
    ]


def test_batch_replay_is_idempotent(spark, messages, output, tmp_path):
    messages.add((1, 2, "2024-01-01 10:00"), (1, 3, "2024-01-01 10:01"))
    await_queries(live_metrics.start_messenger_metrics(messages.stream, output))
    messages.add((1, 2, "2024-01-01 10:01"), (2, 1, "2024-01-01 10:01"))
    query = live_metrics.start_messenger_metrics(messages.stream, output)
    await_queries(query)
    # Simulate a crash after the table write but before Spark commits the batch to the checkpoint.
    for commit_file in tmp_path.glob(
        f"output/_checkpoints/*/commits/*{query.lastProgress.batchId}*"
    ):
        commit_file.unlink()
    messages.add((2, 1, "2024-01-01 10:02"))
    await_queries(live_metrics.start_messenger_metrics(messages.stream, output))
    assert rows_of(live_metrics.read_messenger_metrics(spark, output)) == [
        (at("2024-01-01 10:00"), 2, 5)
    ]


def test_segment_metrics_and_state_eviction(spark, feed, output):
    users_df = make_df(
        spark,
        APP_USERS,
        [(100, "ios", "North", None, None), (101, "ios", None, None, None)],
    )
    feed.add(*make_burst("2024-01-01 10:00", "view", users=5))
    feed.add((100, "like", "2024-01-05 10:00"))
    query = live_metrics.start_segment_metrics(feed.stream, users_df, output)
    await_queries(query)
    assert [
        row[:4] for row in sorted_rows(live_metrics.read_segment_metrics(spark, output))
    ] == [
        ("ios", "North", at("2024-01-01 10:00"), 1),
        ("ios", "North", at("2024-01-05 10:00"), 1),
        ("ios", "unknown", at("2024-01-01 10:00"), 1),
        ("unknown", "unknown", at("2024-01-01 10:00"), 3),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_audience_ratio_tolerates_weeks_of_lag_between_streams(
    spark, feed, messages, output
):
    feed.add(
        *make_burst("2024-01-01 10:00", "view", users=3),
        (1, "view", "2024-01-02 10:00"),
    )
    feed.add((1, "view", "2024-03-01 10:00"))
    await_queries(
        live_metrics.start_audience_ratio(feed.stream, messages.stream, output)
    )
    messages.add(
        *make_burst("2024-01-01 11:00", 7, users=2),
        (None, 7, "2024-01-02 11:00"),
        (1, 7, "2024-01-03 11:00"),
    )
    await_queries(
        live_metrics.start_audience_ratio(feed.stream, messages.stream, output)
    )
    assert sorted_rows(live_metrics.read_audience_ratio(spark, output)) == [
        (date(2024, 1, 1), 3, 2, 1.5),
        (date(2024, 1, 2), 1, 0, None),
    ]


def test_feed_state_is_evicted_while_messenger_stream_is_idle(
    spark, feed, messages, output
):
    messages.add((1, 2, "2024-01-01 10:00"))
    feed.add(*make_burst("2024-01-01 10:00", "view", users=100))
    feed.add((1, "view", "2024-04-01 10:00"))
    feed_query, messenger_query = live_metrics.start_audience_ratio(
        feed.stream, messages.stream, output
    )
    await_queries([feed_query, messenger_query])
    assert feed_query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_out_of_order_file_is_quarantined_with_warning(spark, feed, output, caplog):
    feed.add((1, "view", "2024-01-10 10:00"))
    feed.add((1, "view", "2024-01-11 10:00"))
    feed.add(*make_burst("2024-01-01 10:00", "view", users=50))
    await_queries(live_metrics.start_feed_metrics(feed.stream, output))
    quarantined_df = get_quarantine_table(live_metrics.FEED_METRICS_TABLE).read(
        TableStore(spark, output)
    )
    assert rows_of(quarantined_df.select("bucket", "active_users", "views")) == [
        (at("2024-01-01 10:00"), 50, 50)
    ]
    assert (
        live_metrics.read_feed_metrics(spark, output).count() == 2
        and "out of order" in caplog.text
    )


def test_batch_cost_does_not_grow_with_history(spark, feed, output, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(runner, "KEPT_VERSIONS", 2)
    users_df = make_df(spark, APP_USERS, [(1, "ios", "North", None, None)])
    feed.add(*make_steady_traffic("2024-01-01", 96, "view"))
    for _ in range(4):
        feed.add((1, "view", "2024-01-02 10:00"))
    await_queries(
        live_metrics.start_segment_metrics(
            feed.stream,
            users_df.mapInArrow(count_scanned_rows, users_df.schema),
            output,
        )
    )

    first_partition, second_partition = sorted(
        Path(output, live_metrics.SEGMENT_METRICS_TABLE.name).glob("date=*")
    )
    assert len(list(first_partition.glob("revision=*"))) == 1
    assert [
        pq.read_table(version_dir).num_rows
        for version_dir in second_partition.glob("revision=*")
    ] == [1, 1]
    assert (
        live_metrics.read_segment_metrics(spark, output)
        .groupBy()
        .sum("views")
        .first()[0]
        == 240 + 4
    )
    assert rows_scanned.value == 1


def test_late_event_updates_user_first_seen_date(spark, feed, output):
    feed.add(
        (1, "view", "2024-01-05"), (2, "view", "2024-01-05"), (1, "view", "2024-01-06")
    )
    await_queries(new_users.start_new_users(feed.stream, output))
    feed.add(
        (1, None, "2023-01-01", "2024-01-07"),
        (1, "view", "2024-01-05", "2024-01-07"),
        (2, "view", "2024-01-07"),
    )
    await_queries(new_users.start_new_users(feed.stream, output))
    assert sorted_rows(new_users.read_new_users(spark, output)) == [
        (date(2023, 1, 1), 1, 0, 1),
        (date(2024, 1, 5), 1, 1, 2),
        (date(2024, 1, 6), 0, 1, 1),
        (date(2024, 1, 7), 0, 1, 1),
    ]


def test_user_state_is_sharded_and_only_changed_shards_and_partitions_are_rewritten(
    spark, feed, output
):
    def run_and_count_state_updates():
        query = new_users.start_new_users(feed.stream, output)
        await_queries(query)
        return query.lastProgress.stateOperators[0].numRowsUpdated

    feed.add(*make_burst("2024-01-05", "view", users=10_000))
    assert run_and_count_state_updates() <= 4096
    feed.add(*make_burst("2024-01-05", "view", users=50), (100, "view", "2024-02-01"))
    assert run_and_count_state_updates() == 1
    assert sorted_rows(new_users.read_new_users(spark, output)) == [
        (date(2024, 1, 5), 10_000, 0, 10_000),
        (date(2024, 2, 1), 0, 1, 1),
    ]
    assert (
        len(
            list(
                Path(output, new_users.NEW_USERS_TABLE.name).glob(
                    "month=2024-01/revision=*"
                )
            )
        )
        == 1
    )


def test_shard_state_preserves_per_user_active_dates_across_restarts(
    spark, feed, output, monkeypatch
):
    monkeypatch.setattr(new_users, "_SHARDS", 1)
    monkeypatch.setattr(new_users, "_ROWS_THINNED_AT_ONCE", 15_000)
    rng = random.Random(0)
    user_ids = [-(2**63), 2**63 - 2, 2**63 - 1, *range(-5000, 5000)]
    days = [date(1970, 1, 1) + timedelta(days=offset) for offset in range(-70, 200)]
    visits = [(rng.choice(user_ids), rng.choice(days)) for _ in range(75_000)]
    for start in range(0, len(visits), 25_000):
        feed.add(
            *(
                (user_id, "view", day.isoformat())
                for user_id, day in visits[start : start + 25_000]
            )
        )
        await_queries(new_users.start_new_users(feed.stream, output))
    active_counts = Counter(day for _, day in set(visits))
    new_counts = Counter(dict(sorted(visits, reverse=True)).values())
    expected = [
        (day, new_counts[day], active_counts[day] - new_counts[day], active_counts[day])
        for day in sorted(active_counts)
    ]
    assert sorted_rows(new_users.read_new_users(spark, output)) == expected


def test_bucket_is_closed_once_and_only_by_its_own_source(
    spark, feed, messages, output
):
    feed.add((1, "view", "2024-01-01 10:00"), (None, "view", "2024-01-01 10:01"))
    messages.add((1, 2, "2024-01-01 09:00"))
    await_queries(
        closed_buckets.start_closed_buckets(feed.stream, messages.stream, output)
    )
    assert closed_buckets.read_closed_buckets(spark, output).isEmpty()

    feed.add(
        (1, "like", "2024-01-01 10:00", "2024-01-01 10:14"),
        (1, "view", "2024-01-01 10:15"),
    )
    feed.add(
        (2, "view", "2024-01-01 10:14", "2024-01-01 10:16"),
        (2, "view", "2024-01-01 12:00", "2024-01-01 10:17"),
    )
    await_queries(
        closed_buckets.start_closed_buckets(feed.stream, messages.stream, output)
    )
    assert rows_of(closed_buckets.read_closed_buckets(spark, output)) == [
        ("feed", at("2024-01-01 10:00"), 3, 1)
    ]


def test_streaming_anomaly_results_match_batch(spark, feed, messages, output):
    first_batch = make_steady_traffic("2024-01-01", 60, "view")
    second_batch = make_steady_traffic("2024-01-01 18:00", 40, "like") + make_burst(
        "2024-01-02 04:00", "view"
    )
    for rows in (first_batch, [*second_batch, (1, "view", "2024-01-02 09:00")]):
        feed.add(*rows)
        await_queries(
            closed_buckets.start_verdicts(feed.stream, messages.stream, output)
        )
    series_df = alert_series(
        count_by_bucket(union_events(make_feed_df(spark, first_batch + second_batch)))
    )
    expected = rows_of(rolling_anomalies(series_df).drop("std"))
    assert any(row[-1] for row in expected)
    assert_same_rows(rows_of(closed_buckets.read_verdicts(spark, output)), expected)


def test_alert_service_sends_each_alert_once_and_never_updates_it(
    spark, feed, messages, output
):
    def run_and_collect_alerts():
        await_queries(
            start_alert_service(
                feed.stream, messages.stream, output, AlertSettings("on-call")
            )
        )
        return sorted_rows(
            read_service_alerts(spark, output).select(
                "metric", "bucket", "value", "chart_points"
            )
        )

    feed.add(
        *make_steady_traffic("2024-01-01", 40, "view"),
        *make_burst("2024-01-01 10:00", "view", users=20),
    )
    assert run_and_collect_alerts() == []

    # The burst continues with the same users. Even with a null event time, an arrival advances stream time past the bucket.
    feed.add(
        *make_burst("2024-01-01 10:05", "view", users=20),
        (1, "view", None, "2024-01-01 10:15"),
    )
    with crash_after_writes(2):
        run_and_collect_alerts()
    expected_alerts = [
        ("active_users", at("2024-01-01 10:00"), 20, 41),
        ("views", at("2024-01-01 10:00"), 40, 41),
    ]
    assert run_and_collect_alerts() == expected_alerts

    # A large late burst triggers no alert itself, but widens the baseline bounds enough to mask the next burst.
    late_burst = make_burst(
        "2024-01-01 10:00", "view", users=900, arrived_at="2024-01-01 10:20"
    )
    feed.add(
        *late_burst,
        *make_burst("2024-01-01 10:21", "view", users=100),
        (1, "view", "2024-01-09"),
    )
    assert run_and_collect_alerts() == expected_alerts

    # Stream time has advanced by a week, so the next batch evicts all the old buckets.
    feed.add((2, "view", "2024-01-09"))
    assert run_and_collect_alerts() == expected_alerts
    assert TableStore(spark, output).read(BASELINES_TABLE).count() == 1


def test_ingest_deduplicates_lines_redelivered_much_later(spark, tmp_path, output):
    line_source = FileStreamSource(spark, tmp_path, "feed_lines", inbox.line_stream)
    valid_line = (1, "7\tview\t2024-01-01 10:00:00", "2024-01-01 10:00")
    invalid_line = (2, "junk", "2024-01-01 10:00")
    for rows in (
        [valid_line, valid_line, invalid_line],
        [(3, valid_line[1], "2025-01-01")],
        [invalid_line, valid_line],
    ):
        line_source.add(*rows)
        await_queries(ingest.start_ingest(line_source.stream, FEED_EXPORT, output))
    assert [
        row["line_id"]
        for row in sorted_records(
            ingest.read_ingested_events(spark, FEED_EXPORT, output)
        )
    ] == [1, 3]
    assert rows_of(
        TableStore(spark, output)
        .read(FEED_EXPORT.quarantine)
        .select("line_id", "payload")
    ) == [(2, "junk")]
