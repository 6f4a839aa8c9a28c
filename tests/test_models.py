"""Test model accuracy on held-out data and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, timestamp_seconds

from feedgauge.functions.periods import BUCKET, as_utc, before, last_complete_days
from feedgauge.models.clusters import USAGE_FEATURES, usage_clusters
from feedgauge.models.incident_risk import incident_classifier
from feedgauge.models.seasonality import incident_impact_estimate, metric_forecast
from feedgauge.models.user_return import user_return_model
from feedgauge.operators.events import union_events, filter_to_period
from feedgauge.operators.series import (
    count_by_bucket,
    count_series,
    fill_missing_buckets,
)
from feedgauge.plans.defaults import load_all_events
from feedgauge.plans.estimates import queries
from feedgauge.sources.schemas import INCIDENT_LABELS
from feedgauge.sources.tables import TableReader
from tests.building import make_feed_df, make_df
from tests.comparing import at, sorted_records, rows_of, sorted_rows

TRAINING_CUTOFF = "2024-01-09"


def table(df):
    return pd.DataFrame(sorted_records(df))


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(scope="module")
def forecast(spark, sample_folder):
    return table(queries.metric_forecast(spark, sample_folder))


@pytest.fixture(scope="module")
def incident_scores(spark, sample_folder):
    return table(queries.incident_classifier(spark, sample_folder))


@pytest.fixture(scope="module")
def return_chances(spark, sample_folder):
    return table(queries.user_return_model(spark, sample_folder))


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_folder, forecast):
    counts = count_by_bucket(load_all_events(spark, sample_folder))
    last_week = table(
        count_series(
            fill_missing_buckets(counts, last_complete_days(TRAINING_CUTOFF, 7))
        )
    )
    assert len(forecast) == 5 * 672
    assert (
        (0 <= forecast.lower)
        & (forecast.lower <= forecast.forecast)
        & (forecast.forecast <= forecast.upper)
    ).all()
    for _, series in forecast.assign(naive=last_week.value).groupby(
        ["source", "metric"]
    ):
        assert (series.actual - series.forecast).abs().mean() < (
            series.actual - series.naive
        ).abs().mean()
        assert series.actual.between(series.lower, series.upper).mean() >= 0.9
        assert (series.upper - series.lower).mean() <= 6 * series.naive.std()


def test_forecast_ignores_future_events(spark, sample_folder, forecast):
    cutoff_forecast = table(
        metric_forecast(
            filter_to_period(
                load_all_events(spark, sample_folder), before(TRAINING_CUTOFF)
            ),
            TRAINING_CUTOFF,
        )
    )
    columns = ["forecast", "lower", "upper"]
    np.testing.assert_allclose(cutoff_forecast[columns], forecast[columns], atol=1e-6)


def test_incident_scores_meet_minimum_auc(spark, data_dir, incident_scores):
    large_sample_scores = table(
        queries.incident_classifier(spark, str(data_dir / "sf0.1"))
    )
    for scores, min_auc in ((incident_scores, 0.65), (large_sample_scores, 0.75)):
        assert len(scores) == 2 * 1344 and scores.score.between(0, 1).all()
        assert (
            np.mean(
                [
                    roc_auc(group.is_incident, group.score)
                    for _, group in scores.groupby("source")
                ]
            )
            >= min_auc
        )


def test_incident_scores_ignore_future_events_and_labels(
    spark, sample_folder, incident_scores
):
    scoring_period = last_complete_days("2024-01-16", 14)
    cutoff = "2024-01-08 15:30"
    events = filter_to_period(load_all_events(spark, sample_folder), before(cutoff))
    labels = (
        TableReader(spark, sample_folder)
        .incident_labels()
        .where(col("started_at") < lit(scoring_period.start))
    )
    cutoff_scores = table(incident_classifier(events, labels, scoring_period))
    is_closed = cutoff_scores.bucket < at(cutoff)
    np.testing.assert_allclose(
        cutoff_scores.score[is_closed], incident_scores.score[is_closed], atol=1e-9
    )


def test_return_probabilities_are_discriminative_and_calibrated(
    spark, sample_folder, return_chances
):
    feed = TableReader(spark, sample_folder).feed_actions().where("user_id IS NOT NULL")
    users_before_cutoff, users_after_cutoff = (
        set(table(filter_to_period(feed, period).select("user_id").distinct()).user_id)
        for period in (before(TRAINING_CUTOFF), last_complete_days("2024-01-16", 7))
    )
    assert return_chances.user_id.tolist() == sorted(users_before_cutoff)
    assert (
        set(return_chances.user_id[return_chances.returned])
        == users_before_cutoff & users_after_cutoff
    )
    assert roc_auc(return_chances.returned, return_chances.probability) >= 0.75
    assert return_chances.probability.mean() == pytest.approx(
        return_chances.returned.mean(), abs=0.05
    )


def test_return_probabilities_ignore_future_events(
    spark, sample_folder, return_chances
):
    events = filter_to_period(
        load_all_events(spark, sample_folder), before(TRAINING_CUTOFF)
    )
    cutoff_predictions = table(
        user_return_model(
            events, TableReader(spark, sample_folder).app_users(), TRAINING_CUTOFF
        )
    )
    np.testing.assert_allclose(
        cutoff_predictions.probability, return_chances.probability, atol=1e-9
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clusters_converge_with_low_inertia(spark, data_dir, scale):
    users = table(queries.usage_clusters(spark, str(data_dir / scale)))
    features = np.log1p(users[list(USAGE_FEATURES)])
    centroids = features.groupby(users.cluster).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.cluster).mean() >= 0.98
    assert (
        distances[users.index, users.cluster].sum()
        <= 0.28 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    feed = make_feed_df(
        spark,
        [(user, "view", "2024-01-01") for user in (1, 2, 3, 3, 3, None)]
        + [(4, "view", None)],
    )
    assert table(usage_clusters(union_events(feed))).cluster.tolist() == [0, 0, 1]


def test_impact_matches_injected_outage_and_spike(spark):
    start = as_utc("2024-01-01")
    outage = range(300, 304)
    spike = range(500, 502)
    rows = [
        (user, "view", start + i * BUCKET)
        for i in range(96 * 8)
        if i not in outage
        for user in range(20)
    ]
    rows += [(1, "view", start + i * BUCKET) for i in spike] * 500
    labels = [
        (1, "feed", start + outage.start * BUCKET, start + outage.stop * BUCKET),
        (
            2,
            "feed",
            start + (spike.start + 0.5) * BUCKET,
            start + (spike.stop - 0.5) * BUCKET,
        ),
        (3, "feed", start + 600 * BUCKET, None),
    ]
    estimate = incident_impact_estimate(
        union_events(make_feed_df(spark, rows)), make_df(spark, INCIDENT_LABELS, labels)
    )
    results = rows_of(
        estimate.select("incident_id", "metric", F.round("impact"), "is_significant")
    )
    assert {row[:2]: row[2:] for row in results} == {
        (1, "active_users"): (-80, True),
        (1, "views"): (-80, True),
        (1, "likes"): (0, False),
        (2, "active_users"): (0, False),
        (2, "views"): (1000, True),
        (2, "likes"): (0, False),
    }


def test_impact_covers_long_outage_and_flags_incident_after_last_event(spark):
    start = as_utc("2024-01-01")
    outage = range(96 * 7, 96 * 77)
    rows = [
        (user, "view", start + i * BUCKET)
        for i in range(96 * 84)
        if i not in outage
        for user in range(5)
    ]
    labels = [
        (1, "feed", start + outage.start * BUCKET, start + outage.stop * BUCKET),
        (2, "feed", start + 96 * 85 * BUCKET, start + (96 * 85 + 8) * BUCKET),
    ]
    events = union_events(make_feed_df(spark, [*rows, (1, "view", "1970-01-01")]))
    estimate = incident_impact_estimate(
        events, make_df(spark, INCIDENT_LABELS, labels)
    ).where("metric = 'views'")
    results = sorted_rows(
        estimate.select("incident_id", "buckets", "unpriced_buckets", F.round("impact"))
    )
    assert results == [(1, 6720, 0, -33_600), (2, 0, 8, None)]


def test_forecast_trains_on_history_of_any_age(spark):
    rows = [
        (user, "view", as_utc("2023-09-04") + i * BUCKET)
        for i in range(96 * 7)
        for user in range(5)
    ]
    forecast = table(
        metric_forecast(union_events(make_feed_df(spark, rows)), TRAINING_CUTOFF).where(
            "metric = 'views'"
        )
    )
    np.testing.assert_allclose(forecast.forecast, 5)


def test_close_but_distinct_points_leave_no_empty_clusters(spark):
    views = explode(array_repeat(lit("view"), (col("id") + 1100).cast("int")))
    feed = (
        spark.range(120)
        .select("id", views, timestamp_seconds(lit(0)))
        .toDF("user_id", "action", "time")
    )
    clusters = table(usage_clusters(union_events(feed))).cluster
    assert clusters.is_monotonic_increasing and set(clusters) == {0, 1, 2, 3, 4}
