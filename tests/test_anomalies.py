"""Tests for sigma-threshold anomaly detection on edge cases and against exact rational arithmetic."""

from datetime import timedelta
from fractions import Fraction
from statistics import mean, variance

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.functions.periods import BUCKET
from feedgauge.operators.anomalies import evaluate_latest_points, rolling_anomalies
from feedgauge.operators.profiles import metric_histogram
from tests.building import SERIES, make_df, make_series_df
from tests.comparing import at, sorted_records, sorted_rows

VALUES_AT_THRESHOLD = [9] * 6 + [11] * 3 + [10] * 9 + [13]

# name: (values, mean, std, deviation_pct, is_anomaly)
CASES = {
    "spike": ([100] * 95 + [200], 101.041667, 10.206207, 97.94, True),
    "drop": ([100] * 95 + [10], 99.0625, 9.185587, -89.91, True),
    "old spike": ([200] + [100] * 95, 101.041667, 10.206207, -1.03, False),
    "on the bound": (VALUES_AT_THRESHOLD, 10, 1, 30, False),
    "on the bound, as a rate": (
        [value / 1000 for value in VALUES_AT_THRESHOLD],
        0.01,
        0.001,
        30,
        False,
    ),
    "on the bound, huge": (
        [value * 98765432101 for value in VALUES_AT_THRESHOLD],
        987654321010,
        98765432101,
        30,
        False,
    ),
    "small step on a huge level": (
        [10**12] * 95 + [10**12 + 1],
        1e12,
        0.1020621,
        0,
        True,
    ),
    "too short to fire": ([100] * 9 + [200], 110, 31.622777, 81.82, False),
    "shortest that fires": ([100] * 10 + [200], 109.090909, 30.151134, 83.33, True),
    "one bucket": ([5], 5, None, 0, False),
    "flat": ([0.1] * 96, 0.1, 0, 0, False),
    "all zero": ([0] * 96, 0, 0, None, False),
    "all undefined": ([None] * 12, None, None, None, False),
    "undefined earlier": (
        [None] + [100] * 94 + [200],
        101.052632,
        10.259784,
        97.92,
        True,
    ),
    "undefined last": ([100] * 94 + [200, None], 101.052632, 10.259784, None, False),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    series_df = make_series_df(
        spark, {name: case[0] for name, case in CASES.items()}
    ).repartition(5)
    return {
        row["metric"]: row for row in sorted_records(evaluate_latest_points(series_df))
    }


@pytest.mark.parametrize("name", CASES)
def test_latest_point_statistics_and_anomaly_flag(verdicts, name):
    actual = tuple(
        verdicts[name][column]
        for column in ("mean", "std", "deviation_pct", "is_anomaly")
    )
    assert actual == pytest.approx(CASES[name][1:])


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(0, 60),
        st.none() | st.sampled_from([0, 1, 1, 2, 3, 250, 10**9]),
        min_size=20,
    )
)
def test_rolling_anomalies_match_exact_arithmetic(spark, scaled_values):
    start = at("2024-01-01")
    rows = [
        ("feed", "ctr", start + i * BUCKET, value and value / 1000)
        for i, value in scaled_values.items()
    ]
    scored = sorted_records(
        rolling_anomalies(
            make_df(spark, SERIES, rows), sigmas=1.5, baseline=timedelta(hours=2)
        )
    )
    assert len(scored) == len(rows)
    for row in scored:
        index = (row["bucket"] - start) // BUCKET
        baseline = [
            Fraction(value)
            for i, value in scaled_values.items()
            if index - 8 < i <= index and value is not None
        ]
        can_evaluate = scaled_values[index] is not None and len(baseline) > 1
        is_anomaly = can_evaluate and (
            scaled_values[index] - mean(baseline)
        ) ** 2 > Fraction(9, 4) * variance(baseline)
        assert (row["n"], row["is_anomaly"]) == (len(baseline), is_anomaly)


def test_histogram_bin_edges(spark):
    series_df = make_series_df(
        spark,
        {
            "even": [n / 10 for n in range(11)],
            "flat": [1, 1, None],
            "undefined": [None],
        },
    )
    bins = sorted_rows(
        metric_histogram(series_df).select(
            "metric", "bin", "buckets", "bin_low", "bin_high"
        )
    )
    assert [row[2] for row in bins] == [1] * 9 + [2] + [0] * 5 + [2] + [0] * 4
    assert (bins[10][3], bins[19][4]) == (0.5, 1.5)
