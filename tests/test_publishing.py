"""Test that report and alert jobs are safe to retry or rerun and modify only their own run's output."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.jobs.alerts import (
    REJECTED_RULES,
    AlertSettings,
    catch_up_alerts,
    run_alert_rules,
    run_alerts,
    run_alerts_with_cooldown,
)
from feedgauge.jobs.app_report import backfill_messenger_charts, run_app_report
from feedgauge.jobs.chart_export import export_charts
from feedgauge.jobs.cohort_upserts import COHORT_ACTIVITY, upsert_cohort_activity
from feedgauge.jobs.deliveries import Delivery
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import ALERT_RULES, JOB_RUNS
from tests.building import (
    make_burst,
    make_feed_df,
    make_df,
    make_message_df,
    make_steady_traffic,
)
from tests.comparing import at, sorted_records, sorted_rows
from tests.crashing import crash_after_writes

DASHBOARD_URL = "https://dashboards.example.com/feed"
ON_CALL_SETTINGS = AlertSettings("on-call", DASHBOARD_URL)


@pytest.fixture
def feed(spark):
    return make_feed_df(
        spark,
        make_steady_traffic("2024-01-14", 240, "view")
        + make_burst("2024-01-16 10:31", "view"),
    )


@pytest.fixture
def messages(spark):
    return make_message_df(
        spark,
        make_steady_traffic("2024-01-14", 240, 9) + make_burst("2024-01-16 11:01", 9),
    )


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


def count_rows_by_run(store, table):
    return sorted_rows(store.read(table).groupBy("job", "run_id").count())


def test_app_report_retry_with_display_names(feed, messages, output):
    with crash_after_writes(1):
        run_app_report(feed, messages, output, "2024-01-15 10:59")
    report = run_app_report(
        feed, messages, output, "2024-01-15 10:59", {"messages_sent": "Сообщения"}
    )
    assert sorted_rows(report) == [
        ("audience_ratio", "users_ratio", "2024-01-14", 1.0, "1.0"),
        ("messenger", "message_receivers", "2024-01-14", 1.0, "1"),
        ("messenger", "message_senders", "2024-01-14", 3.0, "3"),
        ("messenger", "Сообщения", "2024-01-14", 240.0, "240"),
        ("retention", "2024-01-14", "0", 1.0, "100%"),
        ("retention", "2024-01-14", "1", 1.0, "100%"),
    ]


def test_invalid_rules_are_stored_and_logged(
    spark, feed, messages, output, store, caplog
):
    rules = [
        (1, "feed", "views", None, None, "growth", DASHBOARD_URL),
        (2, "feed", "Views", 3.0, 24, "growth", None),
    ]
    alerts = run_alert_rules(feed, messages, make_df(spark, ALERT_RULES, rules), output)
    assert sorted_rows(alerts.drop("mean")) == [
        (1, at("2024-01-16 10:30"), 42, "growth", DASHBOARD_URL)
    ]
    assert [rule["rule_id"] for rule in sorted_records(store.read(REJECTED_RULES))] == [
        2
    ]
    assert "name no series" in caplog.text


def test_app_report_with_stored_cohorts_does_not_need_full_history(
    spark, feed, messages, output, store
):
    history = feed.union(
        make_feed_df(spark, [(0, "view", "2023-06-01"), (1, "view", "2024-01-03")])
    )
    upsert_cohort_activity(store, Delivery(1), history)
    from_history = sorted_rows(run_app_report(history, messages, output, "2024-01-17"))
    stored_cohorts = store.read(COHORT_ACTIVITY)
    assert (
        sorted_rows(
            run_app_report(
                feed, messages, output, "2024-01-17", stored_cohorts=stored_cohorts
            )
        )
        == from_history
    )


def test_chart_export_has_unique_points_and_uses_custom_labels(feed, messages, output):
    export_charts(feed, messages, output, "2024-01-16 10:59")
    catalog = sorted_records(
        export_charts(
            feed,
            messages,
            output,
            "2024-01-15",
            {"feed": "Лента_1"},
            {"views": "閲覧 %s"},
        )
    )
    points = pq.read_table(f"{output}/plain/chart_export.parquet").to_pylist()
    keys = {(point["chart"], point["series"], point["x"]) for point in points}
    assert len(points) == len(keys) == sum(series["points"] for series in catalog)
    (views,) = (
        point
        for point in points
        if (point["chart"], point["series"]) == ("feed", "views")
    )
    assert (views["title"], views["display_name"], views["x"], views["y"]) == (
        "Лента_1",
        "閲覧 %s",
        "2024-01-14",
        240,
    )
