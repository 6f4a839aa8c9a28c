"""Operator tests on small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest

from feedgauge.functions.periods import BUCKET, as_utc
from feedgauge.operators import audience, detectors, incidents, retention
from feedgauge.operators.anomalies import alert_episodes
from feedgauge.operators.cooldown import with_cooldown
from feedgauge.operators.events import union_events
from feedgauge.operators.explanations import anomaly_drivers
from feedgauge.operators.replies import messenger_reply_times
from feedgauge.operators.significance import ctr_change_significance
from feedgauge.sources.schemas import APP_USERS, INCIDENT_LABELS
from tests.building import make_feed_df, make_df, make_message_df, make_series_df
from tests.comparing import assert_same_rows, at, rows_of, sorted_rows


def january_date(day):
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


def clock(time):
    return at(f"2024-01-01 {time}")


def make_visits_df(spark, days_by_user):
    rows = [
        (user_id, "view", f"{january_date(day)} 23:59")
        for user_id, days in days_by_user.items()
        for day in days
    ]
    return make_feed_df(spark, rows)


def make_anomaly_flags_df(spark, **flags_by_metric):
    return make_series_df(spark, flags_by_metric).selectExpr(
        "*", "value > 0 AS is_anomaly"
    )


@pytest.fixture
def users(spark):
    return make_df(
        spark, APP_USERS, [(1, "ios", None, None, "ads"), (2, "web", None, None, "ads")]
    )


def test_weekly_retention_excludes_incomplete_week(spark):
    feed_df = make_visits_df(spark, {1: [1, 7, 8, 15, 22], 2: [7, 21], 3: [8], 4: [3]})
    assert sorted_rows(retention.weekly_retention(feed_df, "2024-01-24")) == [
        (january_date(1), 0, 3, 1),
        (january_date(1), 1, 1, 1 / 3),
        (january_date(1), 2, 2, 2 / 3),
        (january_date(8), 0, 1, 1),
    ]


def test_retention_curve_counts_only_completed_day_offsets(spark, users):
    feed_df = make_visits_df(spark, {1: [1, 2, 3], 2: [2, 4], 3: [3]})
    assert sorted_rows(
        retention.retention_curve(feed_df, users, "2024-01-04 23:59:30")
    ) == [
        ("ads", 0, 2, 2, 1),
        ("ads", 1, 2, 1, 0.5),
        ("ads", 2, 1, 1, 1),
        ("unknown", 0, 1, 1, 1),
    ]


def test_decay_fit_recovers_exact_power_law_and_requires_three_points(spark):
    days_by_user = {
        1: [1, 2, 3, 5],
        2: [1, 2, 3],
        3: [1, 2],
        4: [1, 2],
        5: [1],
        6: [1],
        7: [1],
        8: [1],
        9: [2, 3, 4],
    }
    fit_df = retention.retention_decay_fit(
        make_visits_df(spark, days_by_user), "2024-01-10"
    )
    assert_same_rows(rows_of(fit_df), [(january_date(1), 8, 3, 0.5, 0.5 / 7, 0.5 / 30)])


def test_rolling_active_users_excludes_users_after_seven_and_thirty_days(spark):
    events_df = union_events(
        make_visits_df(spark, {1: [1], 2: [7], 3: [8, 31]}),
        make_message_df(spark, [(1, 2, "2024-01-08")]),
    )
    expected = [
        *(
            (source, january_date(1), 1, 1, 1, 1.0)
            for source in ("feed", audience.WHOLE_APP)
        ),
        *(
            (source, january_date(7), 1, 2, 2, 0.5)
            for source in ("feed", audience.WHOLE_APP)
        ),
        ("feed", january_date(8), 1, 2, 3, 1 / 3),
        ("feed", january_date(31), 1, 1, 2, 0.5),
        ("messenger", january_date(8), 1, 1, 1, 1.0),
        (audience.WHOLE_APP, january_date(8), 2, 3, 3, 2 / 3),
        (audience.WHOLE_APP, january_date(31), 1, 1, 3, 1 / 3),
    ]
    assert_same_rows(rows_of(audience.rolling_active_users(events_df)), expected)


def test_weekly_flow_classifies_new_retained_reactivated_and_churned_users(spark):
    events_df = union_events(make_visits_df(spark, {1: [1, 14], 2: [7, 15], 3: [8]}))
    assert sorted_rows(audience.weekly_audience_flow(events_df)) == [
        ("feed", january_date(1), 2, 2, 0, 0, 0),
        ("feed", january_date(8), 2, 1, 1, 0, 1),
        ("feed", january_date(15), 1, 0, 0, 1, 2),
    ]


def test_seasonal_detector_flags_outage_but_not_value_at_threshold(spark):
    views = {"10:00": {1: 4, 5: 9, 6: 10, 7: 11}, "11:00": {5: 9, 6: 10, 7: 11, 8: 13}}
    rows = [
        (1, "view", f"{january_date(day)} {time}")
        for time in views
        for day, n in views[time].items()
        for _ in range(n)
    ]
    result_df = detectors.seasonal_anomalies(
        union_events(make_feed_df(spark, rows)), "2024-01-09", days=1, baseline_days=3
    )
    assert sorted_rows(
        result_df.where("metric = 'views' AND mean > 0").drop("source", "metric")
    ) == [
        (at("2024-01-08 10:00"), 0, 11, 4, 10, 1, True),
        (at("2024-01-08 11:00"), 13, 11, 0, 10, 1, False),
    ]


def test_quartile_anomaly_requires_value_strictly_outside_bounds_and_nonzero_iqr(spark):
    series_df = make_series_df(
        spark,
        {"beyond": [1, 2, 3, 4, 100], "flat": [5, 5, 5, 5, 9], "on": [1, 2, 3, 4, 10]},
    )
    result_df = detectors.quartile_anomalies(series_df).where("n = 5")
    assert sorted_rows(
        result_df.select("metric", "q1", "q3", "lower", "upper", "is_anomaly")
    ) == [
        ("beyond", 2, 4, -4, 10, True),
        ("flat", 5, 5, 5, 5, False),
        ("on", 2, 4, -4, 10, False),
    ]


def test_platform_activity_gap_can_exceed_overall_feed_gap(spark, users):
    user_by_time = {"10:14": 1, "10:15": 2, "10:44": 2, "11:00": 1}
    events_df = union_events(
        make_feed_df(
            spark,
            [(user_id, "view", clock(time)) for time, user_id in user_by_time.items()],
        )
    )
    assert sorted_rows(detectors.find_silent_periods(events_df, users)) == [
        ("feed", "platform:ios", clock("10:15"), clock("11:00"), 3),
        ("feed", "total", clock("10:45"), clock("11:00"), 1),
    ]


def test_single_non_anomalous_bucket_ends_episode(spark):
    assert sorted_rows(
        alert_episodes(
            make_anomaly_flags_df(spark, views=[1, 1, 0, 1], likes=[0, 1, 0, 0])
        )
    ) == [
        ("feed", clock("00:00"), clock("00:30"), 3, "likes,views"),
        ("feed", clock("00:45"), clock("01:00"), 1, "views"),
    ]


def test_backtest_counts_true_positive_false_positive_and_false_negative(spark):
    # A single spike among twelve values is 11 / sqrt(12) = 3.18 standard deviations from the mean.
    series_df = make_series_df(spark, {"views": ([1] * 11 + [9]) * 2})
    periods = [
        (clock("02:50"), clock("03:10")),
        (clock("04:00"), clock("04:30")),
        (clock("05:45"), None),
    ]
    labels_df = make_df(
        spark,
        INCIDENT_LABELS,
        [(incident_id, "feed", *period) for incident_id, period in enumerate(periods)],
    )
    assert sorted_rows(
        incidents.detector_backtest(
            series_df, labels_df, sigmas=[3, 4], baseline_hours=[3]
        )
    ) == [
        ("feed", 4, 3, 0, 0, 2, 0),
        ("feed", 3, 3, 2, 1, 2, 1),
        ("messenger", 3, 3, 0, 0, 0, 0),
        ("messenger", 4, 3, 0, 0, 0, 0),
    ]


def test_detection_delay_is_measured_to_end_of_first_alerted_bucket_in_incident(spark):
    flags_by_detector = {
        "quick": make_anomaly_flags_df(spark, views=[1, 1, 1, 0]),
        "slow": make_anomaly_flags_df(spark, views=[0, 0, 0, 1]),
    }
    labels_df = make_df(
        spark, INCIDENT_LABELS, [(1, "feed", clock("00:20"), clock("00:45"))]
    )
    delays_df = incidents.incident_detection_delay(flags_by_detector, labels_df).select(
        "detector", "alerted_at", "delay_minutes"
    )
    assert sorted_rows(delays_df) == [
        ("quick", clock("00:30"), 10),
        ("slow", None, None),
    ]


def test_slice_moving_opposite_to_anomaly_has_negative_share(spark, users):
    baseline_rows = [
        (user_id, "view", as_utc("2024-01-01") + index * BUCKET)
        for index in range(11)
        for user_id in (1, 2, 2)
    ]
    events_df = union_events(
        make_feed_df(spark, baseline_rows + [(1, "view", clock("02:45"))] * 13)
    )
    slices_df = anomaly_drivers(events_df, users, ["platform"]).where(
        "metric = 'views'"
    )
    expected = [("ios", 13, 2.0, 1.2), ("web", 0, 22 / 12, -0.2)]
    assert_same_rows(
        rows_of(slices_df.select("slice", "value", "baseline", "share")), expected
    )


def test_cooldown_lasts_exactly_one_hour_and_is_not_extended_by_suppressed_alerts(
    spark,
):
    alerts_df = make_anomaly_flags_df(
        spark, likes=[0, 1], views=[1, 0, 0, 1, 1, 1, 0, 1, 0, 1]
    ).where("is_anomaly")
    result_df = with_cooldown(alerts_df.withColumnRenamed("bucket", "slot"))
    assert sorted_rows(
        result_df.select("metric", "slot", "is_sent", "last_sent_at")
    ) == [
        ("likes", clock("00:15"), True, clock("00:15")),
        ("views", clock("00:00"), True, clock("00:00")),
        ("views", clock("00:45"), False, clock("00:00")),
        ("views", clock("01:00"), True, clock("01:00")),
        ("views", clock("01:15"), False, clock("01:00")),
        ("views", clock("01:45"), False, clock("01:00")),
        ("views", clock("02:15"), True, clock("02:15")),
    ]


def test_ctr_change_standard_error_is_clustered_by_user(spark):
    counts = {(1, 1): (2, 0), (2, 1): (2, 2), (1, 8): (1, 1), (3, 8): (3, 0)}
    rows = [
        (user_id, action, str(january_date(day)))
        for (user_id, day), (views, likes) in counts.items()
        for action in ["view"] * views + ["like"] * likes
    ]
    standard_error = math.hypot(3 / 16 + 1 / 4, 1 / 4, 3 / 16)
    result_df = ctr_change_significance(make_feed_df(spark, rows))
    assert_same_rows(
        rows_of(result_df),
        [(january_date(8), 3, 0.25, 0.5, -0.25, standard_error, False)],
    )


def test_reply_must_be_strictly_after_message_and_within_one_day(spark):
    rows = [(1, 2, clock("10:00"))] * 2 + [
        (2, 1, clock("10:00")),
        (2, 1, clock("10:00:30.5")),
        (1, 1, clock("11:00")),
    ]
    replies_df = messenger_reply_times(
        make_message_df(spark, [*rows, (1, 2, "2024-01-02 10:00:30.5")])
    )
    expected_first_day = (january_date(1), 4, 3, 0.75, 30.5, 0.2 * 30.5 + 0.8 * 86_400)
    assert_same_rows(
        rows_of(replies_df),
        [expected_first_day, (january_date(2), 1, 0, 0.0, None, None)],
    )
