"""Compare iterative estimators with pure Python reference implementations."""

from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise
from statistics import mean, median, stdev, variance

import numpy as np
import pytest

from feedgauge.functions.periods import DAY
from feedgauge.models.joint_score import joint_anomaly_score
from feedgauge.operators import baselines
from feedgauge.operators.events import union_events
from feedgauge.plans.alerts import queries
from feedgauge.plans.estimates import queries as estimates
from feedgauge.plans.metrics.queries import feed_metrics_by_segment
from tests.building import SERIES, make_feed_df, make_df
from tests.comparing import assert_same_rows, at, sorted_records, rows_of, sorted_rows


@pytest.fixture(scope="module", params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def points(spark, folder):
    return rows_of(
        queries.rolling_anomalies(spark, folder).select(
            "source", "metric", "bucket", "value"
        )
    )


def reference_clipped_baseline(values):
    retained, iterations = [Fraction(str(value)) for value in values], 0
    while len(retained) > 1:
        sample_mean, sample_variance = mean(retained), variance(retained)
        inliers = [
            value
            for value in retained
            if (value - sample_mean) ** 2 <= 9 * sample_variance
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(retained),
        len(values) - len(retained),
        iterations,
        float(mean(retained)),
        stdev(retained) if len(retained) > 1 else None,
    )


def reference_level_shifts(values_by_day):
    """Split a `{day: value}` series by binary segmentation, evaluating every split with exact fractions."""
    days = sorted(values_by_day)
    values = [Fraction(values_by_day[day]) for day in days]

    def cost(splits):
        segments = (values[start:end] for start, end in pairwise(sorted(splits)))
        return sum(
            sum(value * value for value in segment) - sum(segment) ** 2 / len(segment)
            for segment in segments
        )

    splits = {0, len(values)}
    for _ in range(4):
        candidates = [
            split
            for split in range(len(values))
            if all(abs(split - other) >= 3 for other in splits)
        ]
        best_split = min(
            candidates, key=lambda split: cost(splits | {split}), default=None
        )
        if best_split is not None and cost(splits | {best_split}) < cost(splits):
            splits.add(best_split)
    return [
        (days[a], days[b - 1], b - a, float(mean(values[a:b])))
        for a, b in pairwise(sorted(splits))
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [1, 2] * 20 + [10**power for power in range(2, 12)]
    rows = [
        ("feed", "views", at("2024-01-01") + index * DAY, value)
        for index, value in enumerate(values)
    ]
    (summary,) = sorted_records(
        baselines.sigma_clipped_baseline(make_df(spark, SERIES, rows))
    )
    assert (
        summary["kept"],
        summary["dropped"],
        summary["rounds"],
        summary["mean"],
    ) == (40, 10, 10, 1.5)


def test_level_shifts_break_ties_exactly(spark):
    cases = {
        "equal steps": [0, 0, 0, 7, 7, 7] * 4,
        "equal steps, huge": [3, 3, 3, 10**12 + 1, 10**12 + 1, 10**12 + 1] * 4,
        "flat": [5] * 12,
        "too short": [1, 1, 9, 9, 9],
    }
    series = {
        name: {
            date(2024, 1, 1) + timedelta(2 * i): v for i, v in enumerate(cases[name])
        }
        for name in cases
    }
    rows = [
        (name, day, value)
        for name, values_by_day in series.items()
        for day, value in values_by_day.items()
    ]
    result_df = baselines.detect_level_shifts(
        make_df(spark, {"name": "string", "day": "date", "value": "bigint"}, rows),
        ["name"],
    )
    assert_same_rows(
        rows_of(result_df),
        [
            (name, *segment)
            for name, values_by_day in series.items()
            for segment in reference_level_shifts(values_by_day)
        ],
    )


def test_joint_score_requires_two_training_buckets(spark):
    times = ("2024-01-01 05:00", "2024-01-09 05:00", "2024-01-09 06:00")
    feed = make_feed_df(spark, [(1, "view", time) for time in times])
    assert sorted_rows(joint_anomaly_score(union_events(feed), "2024-01-09")) == [
        (at("2024-01-09 05:00"), 1, None, False),
        (at("2024-01-09 06:00"), 0, None, False),
    ]
