"""Test daily metrics, bucket metrics and retention against hand-computed results."""

from datetime import date, timedelta

import pytest

from feedgauge.operators import audience, daily, reports, retention, series
from feedgauge.operators.anomalies import current_anomalies
from feedgauge.operators.events import union_events
from tests.building import make_feed_df, make_message_df
from tests.comparing import at, rows_of, sorted_rows

AS_OF = "2024-01-16 10:59"


@pytest.fixture
def feed(spark):
    return make_feed_df(
        spark,
        [
            (
                1,
                "view",
                "2023-12-31 23:59:59",
            ),  # first seen just before the oldest cohort
            (2, "view", "2024-01-01 00:00:00"),
            (2, "view", "2024-01-08 23:59:59"),  # just before the 7-day window
            (1, "view", "2024-01-09 00:00:00"),  # a returning user
            (3, "view", "2024-01-13 08:00:00"),
            (3, "like", "2024-01-13 08:01:00"),
            (4, "view", "2024-01-13 09:00:00"),
            (3, "like", "2024-01-14 12:00:00"),  # a day without views
            (1, "view", "2024-01-15 10:44:59"),  # just before the 24-hour window
            (3, "view", "2024-01-15 10:45:00"),
            (3, "like", "2024-01-15 10:50:00"),
            (4, "view", "2024-01-15 10:59:59"),
            (4, "view", "2024-01-15 11:00:00"),
            (2, "view", "2024-01-16 10:44:59"),  # the last closed bucket
            (5, "view", "2024-01-16 10:45:00"),  # the open bucket, and today's cohort
            (3, "view", "2024-01-16 12:00:00"),  # after AS_OF
        ],
    )


@pytest.fixture
def messages(spark):
    return make_message_df(
        spark,
        [
            (1, 2, "2024-01-08 23:59:59"),
            (1, 2, "2024-01-12 09:00:00"),  # a day without feed events
            (3, 4, "2024-01-13 09:00:00"),
            (3, 4, "2024-01-13 09:05:00"),
            (1, 2, "2024-01-15 11:00:00"),
            (1, 3, "2024-01-15 11:05:00"),
            (6, 4, "2024-01-15 11:14:59"),
            (6, 1, "2024-01-16 00:00:00"),
        ],
    )


def test_feed_daily_metrics(feed):
    assert rows_of(daily.feed_daily_metrics(feed, AS_OF)) == [
        ("2024-01-09", 1, 1, 0, 0.0),
        ("2024-01-13", 2, 2, 1, 0.5),
        ("2024-01-14", 1, 0, 1, None),
        ("2024-01-15", 3, 4, 1, 0.25),
    ]


def test_messenger_daily_metrics(messages):
    assert rows_of(daily.messenger_daily_metrics(messages, AS_OF)) == [
        ("2024-01-12", 1, 1, 1),
        ("2024-01-13", 2, 1, 1),
        ("2024-01-15", 3, 2, 3),
    ]


def test_audience_ratio_drops_days_missing_from_either_source(feed, messages):
    assert rows_of(daily.audience_ratio(feed, messages, AS_OF)) == [
        ("2024-01-13", 2.0),
        ("2024-01-15", 1.5),
    ]


def test_daily_summary_covers_only_previous_day(feed):
    def get_summary_texts(as_of):
        return rows_of(
            reports.feed_daily_summary(
                daily.feed_daily_metrics(feed, as_of), as_of
            ).select("text")
        )

    assert get_summary_texts("2024-01-15") == [
        ("Feed metrics for 2024-01-14\nDAU: 1\nViews: 0\nLikes: 1\nCTR: n/a",)
    ]
    assert get_summary_texts("2024-01-13") == []


def test_bucket_metrics(feed, messages):
    assert rows_of(series.feed_bucket_metrics(feed, AS_OF)) == [
        (at("2024-01-15 10:45"), 2, 1, 2, 0.5),
        (at("2024-01-15 11:00"), 1, 0, 1, 0.0),
        (at("2024-01-16 10:30"), 1, 0, 1, 0.0),
    ]
    assert rows_of(series.messenger_bucket_metrics(messages, AS_OF)) == [
        (at("2024-01-15 11:00"), 2, 3),
        (at("2024-01-16 00:00"), 1, 1),
    ]


def test_bucket_width_and_lookback_are_configurable(feed):
    hourly = series.feed_bucket_metrics(
        feed, "2024-01-15 11:30", timedelta(hours=2), timedelta(hours=1)
    )
    assert rows_of(hourly) == [(at("2024-01-15 10:00"), 3, 1, 3, 0.333)]


def test_null_user_events_count_in_daily_but_not_bucket_metrics(spark):
    null_user_feed = make_feed_df(spark, [(None, "view", "2024-01-15 12:00")])
    assert rows_of(daily.feed_daily_metrics(null_user_feed, AS_OF)) == [
        ("2024-01-15", 0, 1, 0, 0.0)
    ]
    assert rows_of(series.feed_bucket_metrics(null_user_feed, AS_OF)) == [
        (at("2024-01-15 12:00"), 0, 0, 0, None)
    ]


def test_source_without_recent_events_is_marked_stale(feed, messages):
    anomaly_flags = current_anomalies(union_events(feed, messages), AS_OF).select(
        "source", "is_anomaly", "is_stale"
    )
    assert (
        sorted_rows(anomaly_flags)
        == [("feed", False, False)] * 4 + [("messenger", False, True)] * 2
    )


def test_returning_user_is_excluded_from_new_cohorts(feed):
    cohort_counts = [
        (start.day, day.day, users)
        for start, day, users in rows_of(retention.cohort_activity(feed, AS_OF))
    ]
    assert cohort_counts == [
        (1, 1, 1),
        (1, 8, 1),
        (1, 16, 1),
        (13, 13, 2),
        (13, 14, 1),
        (13, 15, 2),
    ]


def test_cohort_activity_supports_long_lookback(spark):
    days = [
        date(2023, 9, 1) + timedelta(days=offset)
        for offset in (0, 1, 62, 63, 64, 65, 127, 128, 137)
    ]
    returning_user_rows = [(2, "view", "2020-01-01"), (2, "view", "2023-12-01")]
    feed = make_feed_df(
        spark, [(1, "view", str(day)) for day in days] + returning_user_rows
    )
    assert rows_of(retention.cohort_activity(feed, AS_OF, cohorts=200)) == [
        (days[0], day, 1) for day in days
    ]


def test_retention_matrix_has_all_columns_and_null_gaps(feed):
    matrix = retention.retention_matrix(retention.cohort_activity(feed, AS_OF))
    assert matrix.columns == ["start_day", *(f"day_{n}" for n in range(16))]
    assert rows_of(matrix) == [
        (date(2024, 1, 1), *(1.0 if n in (0, 7, 15) else None for n in range(16))),
        (date(2024, 1, 13), 1.0, 0.5, 1.0, *[None] * 13),
    ]


def test_gap_equal_to_timeout_does_not_split_session(spark):
    feed = make_feed_df(
        spark,
        [(1, "view", "2024-01-01 23:40"), (1, "like", "2024-01-02 00:40:00.000001")],
    )
    messages = make_message_df(spark, [(1, 2, "2024-01-02 00:10")] * 2)
    assert sorted_rows(audience.app_sessions(union_events(feed, messages))) == [
        (1, at("2024-01-01 23:40"), at("2024-01-02 00:10"), 3, 1, 0, 2),
        (
            1,
            at("2024-01-02 00:40:00.000001"),
            at("2024-01-02 00:40:00.000001"),
            1,
            0,
            1,
            0,
        ),
    ]
