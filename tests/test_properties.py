"""Property-based tests over generated events."""

from collections import Counter, defaultdict
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from feedgauge.operators.anomalies import current_anomalies
from feedgauge.operators.audience import app_sessions
from feedgauge.operators.events import union_events
from feedgauge.operators.retention import cohort_activity
from feedgauge.plans.alerts.queries import rolling_anomalies
from tests.building import make_feed_df
from tests.comparing import at, rows_of, sorted_rows

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def events_strategy(start, end):
    event = st.tuples(
        st.none() | st.integers(1, 6), st.just("view"), st.datetimes(at(start), at(end))
    )
    return st.lists(event, max_size=60)


@few_examples
@given(
    events_strategy("2024-01-08", "2024-01-18"), st.integers(1, 8), st.integers(1, 4)
)
def test_cohorts_match_reference_under_any_partitioning(
    spark, rows, num_cohorts, num_partitions
):
    as_of = at("2024-01-16 10:59")
    days_by_user = defaultdict(set)
    for user, _, time in rows:
        if user is not None and time < as_of:
            days_by_user[user].add(time.date())
    new_user_days = [
        days
        for days in days_by_user.values()
        if 1 <= (as_of.date() - min(days)).days <= num_cohorts
    ]
    cohort_counts = Counter((min(days), day) for days in new_user_days for day in days)
    activity = cohort_activity(
        make_feed_df(spark, rows).repartition(num_partitions), as_of, num_cohorts
    )
    assert rows_of(activity) == sorted(
        (*key, users) for key, users in cohort_counts.items()
    )


@few_examples
@given(
    events_strategy("2024-01-01 21:00", "2024-01-02 03:00"),
    st.sampled_from([7, 30, 100]),
)
def test_sessions_match_sequential_reference(spark, rows, timeout_minutes):
    timeout = timedelta(minutes=timeout_minutes)
    sessions = []
    for user, time in sorted(
        (user, time) for user, _, time in rows if user is not None
    ):
        if not sessions or sessions[-1][0] != user or time - sessions[-1][2] > timeout:
            sessions.append((user, time, time, 0))
        sessions[-1] = (user, sessions[-1][1], time, sessions[-1][3] + 1)
    assert [
        row[:4]
        for row in sorted_rows(
            app_sessions(union_events(make_feed_df(spark, rows)), timeout)
        )
    ] == sessions
