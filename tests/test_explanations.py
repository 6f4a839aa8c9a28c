"""Test that the root cause search identifies the causes of injected anomalies."""

from itertools import product

import pytest

from feedgauge.functions.periods import BUCKET, DAY
from feedgauge.operators.events import union_events
from feedgauge.operators.explanations import anomaly_root_cause_search
from feedgauge.plans.alerts import queries
from feedgauge.sources.schemas import APP_USERS
from tests.building import make_feed_df, make_df
from tests.comparing import at, sorted_records

DIMENSIONS = ("platform", "country", "city", "origin")
SEGMENTS = product(
    ["ios", "web", None],
    ["North", "South"],
    ["A", "B", "C", "D", "E"],
    ["ads", "organic"],
)
USERS = [(user, *segment) for user, segment in enumerate(SEGMENTS)]

# name: (affected-user predicate, their views and likes in the last bucket, metric to explain, expected slices)
ROOT_CAUSE_CASES = {
    "one platform": (
        lambda user: user[1] == "web",
        (20, 1),
        "views",
        [("web", "all", "all", "all")],
    ),
    "a pair of dimensions": (
        lambda user: user[1] is None and user[4] == "ads",
        (20, 1),
        "views",
        [("unknown", "all", "all", "ads")],
    ),
    "two cities go dark": (
        lambda user: user[3] in "BD",
        (0, 0),
        "active_users",
        [("all", "all", "B", "all"), ("all", "all", "D", "all")],
    ),
    "a broken like button": (
        lambda user: user[2] == "South",
        (2, 0),
        "ctr",
        [("all", "South", "all", "all")],
    ),
    "everybody": (lambda user: True, (9, 1), "views", [("all", "all", "all", "all")]),
}
CASE_START_TIMES = {
    name: at("2024-01-01") + 2 * index * DAY
    for index, name in enumerate(ROOT_CAUSE_CASES)
}
BASELINE_BUCKETS = 20

# name: (last-bucket views for each of 30 cities with a baseline of 2, expected finding, expected cities)
SURGE_CASES = {
    "five cities": ([20] * 5 + [2] * 25, "local", list("01234")),
    "six cities": ([20] * 6 + [2] * 24, "local", list("012345")),
    "a flood of five days' traffic": ([5 * 96 * 60] + [2] * 29, "local", ["0"]),
    "all cities": ([9] * 30, "evenly_spread", ["all"]),
    "one city has only half of it": ([92] + [5] * 29, "unexplained", ["0"]),
}
SURGE_START_TIMES = dict(zip(SURGE_CASES, CASE_START_TIMES.values()))


@pytest.fixture(scope="module")
def explanations(spark):
    rows = []
    for name, (is_affected, affected_counts, _, _) in ROOT_CAUSE_CASES.items():
        for index, user in product(range(BASELINE_BUCKETS + 1), USERS):
            views, likes = (
                affected_counts
                if index == BASELINE_BUCKETS and is_affected(user)
                else (2, 1)
            )
            rows += [
                (user[0], action, CASE_START_TIMES[name] + index * BUCKET)
                for action in ["view"] * views + ["like"] * likes
            ]
    return sorted_records(
        anomaly_root_cause_search(
            union_events(make_feed_df(spark, rows)), make_df(spark, APP_USERS, USERS)
        )
    )


@pytest.mark.parametrize("name", ROOT_CAUSE_CASES)
def test_finds_injected_root_cause(explanations, name):
    *_, metric, expected = ROOT_CAUSE_CASES[name]
    bucket = CASE_START_TIMES[name] + BASELINE_BUCKETS * BUCKET
    slices = [
        row
        for row in explanations
        if (row["metric"], row["bucket"]) == (metric, bucket)
    ]
    assert [
        tuple(row[dimension] for dimension in DIMENSIONS) for row in slices
    ] == expected
    assert sum(row["share"] for row in slices) == pytest.approx(1)


def test_classifies_surges_of_varying_scope_and_magnitude_across_cities(spark):
    rows = [
        (city, "view", SURGE_START_TIMES[name] + index * BUCKET)
        for name, (surge, _, _) in SURGE_CASES.items()
        for index, views in enumerate([[2] * 30] * BASELINE_BUCKETS + [surge])
        for city in range(30)
        for _ in range(views[city])
    ]
    users = make_df(
        spark,
        APP_USERS,
        [(city, "ios", "North", str(city), "ads") for city in range(30)],
    )
    results = sorted_records(
        anomaly_root_cause_search(union_events(make_feed_df(spark, rows)), users).where(
            "metric = 'views'"
        )
    )
    for name, (_, finding, cities) in SURGE_CASES.items():
        slices = [
            row
            for row in results
            if row["bucket"] == SURGE_START_TIMES[name] + BASELINE_BUCKETS * BUCKET
        ]
        assert [(row["finding"], row["city"]) for row in slices] == [
            (finding, city) for city in cities
        ], name
