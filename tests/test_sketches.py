"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds, when
from feedgauge.operators import sketches
from feedgauge.operators.events import union_events
from feedgauge.plans.defaults import load_all_events
from feedgauge.plans.estimates import queries
from tests.building import make_message_df
from tests.comparing import sorted_records, rows_of, sorted_rows


@pytest.fixture(scope="module", params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    return rows_of(
        load_all_events(spark, folder).select(
            "source", "user_id", "receiver_id", "time", "arrived_at"
        )
    )


def approx_user_count(users):
    return pytest.approx(len(users - {None}), rel=0.05, abs=2)


def test_large_audiences_expire_from_window_after_exactly_one_day(spark):
    # 200,000 users in the first bucket, then one other user 23h45m and 24h later.
    seconds = (
        when(col("id") == 0, 85_500).when(col("id") == 1, 86_400).otherwise(0) + 7200
    )
    feed = spark.range(200_002).select(
        greatest("id", lit(1)), lit("view"), timestamp_seconds(seconds)
    )
    estimates = sketches.approx_bucket_audiences(
        union_events(feed.toDF("user_id", "action", "time"))
    )
    approx_total = pytest.approx(200_000, rel=0.03)
    assert [row[3:] for row in sorted_rows(estimates)] == [
        (approx_total, approx_total),
        (1, approx_total),
        (1, 1),
    ]


def assert_heavy_accounts(estimates, exact_counts_by_role):
    for role, counts in exact_counts_by_role.items():
        del counts[None]
        total = counts.total()
        reported = {row["user_id"]: row for row in estimates if row["role"] == role}
        assert {user for user, count in counts.items() if count > total / 1000} <= set(
            reported
        )
        for user, row in reported.items():
            assert counts[user] >= total / 2000
            assert (row["events"], row["total"]) == (
                pytest.approx(counts[user], abs=total / 2000),
                total,
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 999 == 1, -2)
        .when(row_id % 2004 == 2, -3)
        .otherwise(row_id)
    )
    feed = spark.range(0, 600_000, numPartitions=7).select(user.alias("user_id"))
    estimates = sorted_records(
        sketches.approx_heavy_accounts(feed, make_message_df(spark))
    )
    assert_heavy_accounts(
        estimates, {"reader": Counter(user for (user,) in rows_of(feed))}
    )
    assert [row["user_id"] for row in estimates] == [-2, -1]
