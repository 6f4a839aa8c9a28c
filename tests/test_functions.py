"""Test calendar arithmetic and number formatting."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feedgauge.functions import periods
from feedgauge.functions.numbers import (
    deviation_pct,
    format_fixed,
    format_percent,
    format_plain,
    safe_divide,
    round_half_even,
)
from feedgauge.functions.periods import as_utc
from tests.building import make_df
from tests.comparing import at, rows_of

# Edge cases: pre-epoch, a period boundary, the session time zone's DST gap and overlap, and fractional seconds.
TIMES = [
    "1969-12-31 23:59:59.999999",
    "2024-01-15 00:00:00",
    "2023-03-12 02:30:00",
    "2023-11-05 04:14:59",
    "2024-01-14 23:44:59.25",
]


def evaluate_expressions(spark, data_type, values, *expressions):
    return rows_of(
        make_df(spark, {"x": data_type}, [(value,) for value in values]).select(
            *expressions
        )
    )


def test_calendar_functions_use_utc(spark):
    day = periods.to_utc_date("x")
    floored = periods.floor_timestamp("x")
    slot = periods.slot_of_day("x")
    results = evaluate_expressions(
        spark, "timestamp", TIMES, day, periods.week_start(day), floored, slot
    )
    for time, result in zip(map(at, TIMES), results, strict=True):
        bucket = time.replace(minute=time.minute // 15 * 15, second=0, microsecond=0)
        monday = time.date() - timedelta(days=time.weekday())
        assert result == (
            time.date(),
            monday,
            bucket,
            time.hour * 4 + time.minute // 15,
        )


def test_periods_exclude_incomplete_days_and_buckets():
    assert periods.last_complete_days("2024-01-16 10:59", 7) == periods.Period(
        as_utc("2024-01-09"), as_utc("2024-01-16")
    )
    assert periods.closed_buckets("2024-01-16 10:45").end == as_utc("2024-01-16 10:45")
    assert periods.closed_buckets("2024-01-16 10:59:59").start == as_utc(
        "2024-01-15 10:45"
    )
    assert periods.last_complete_days("2024-01-16T01:00+03:00", 1).start.date() == date(
        2024, 1, 14
    )


def test_ratios_match_numpy_rounding_and_python_formatting(spark):
    values = [likes / views for likes in range(120) for views in range(1, 81)] + [
        0.5075,
        0.205,
        0.215,
        12345678.9,
    ]
    results = evaluate_expressions(
        spark,
        "double",
        values,
        round_half_even("x", 3),
        format_fixed("x"),
        format_percent("x"),
    )
    assert results == [
        (np.round(value, 3), f"{value:.2f}", f"{value:.0%}") for value in values
    ]


def test_plain_numbers_have_no_exponent_or_padding(spark):
    results = evaluate_expressions(
        spark,
        "double",
        [2.0, 1.83, 0.001, 3e10, None],
        format_plain("x"),
        format_plain("x", 1),
    )
    assert results == [
        ("2", "2.0"),
        ("1.83", "1.83"),
        ("0.001", "0.001"),
        ("30000000000", "30000000000.0"),
        (None, None),
    ]


def test_undefined_ratios_are_null(spark):
    assert evaluate_expressions(
        spark, "bigint", [0], safe_divide(lit(1), "x"), deviation_pct("x", "x")
    ) == [(None, None)]
