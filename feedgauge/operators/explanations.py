"""Root cause analysis: attribute alerts to user segments."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    rank,
    row_number,
    sqrt,
    when,
)

from feedgauge.functions.numbers import safe_divide
from feedgauge.functions.periods import BUCKET, shift, bucket_starts_before
from feedgauge.operators.anomalies import DEFAULT_BASELINE, rolling_anomalies
from feedgauge.operators.daily import ALL
from feedgauge.operators.measures import APP_BUCKET_SPEC, sums
from feedgauge.operators.series import (
    SERIES_KEY,
    alert_series,
    count_series,
    count_by_segment,
)
from feedgauge.scratch import checkpoint

LOCAL = "local"
EVEN = "evenly_spread"
UNEXPLAINED = "unexplained"

_ALERT_KEY = (*SERIES_KEY, "bucket")
# A suspect slice's share must exceed its usual share by both this odds ratio and this many standard errors.
_SUSPECT_MIN_ODDS_RATIO = 2
_SUSPECT_MIN_STD_ERRORS = 3
# Also report suspects with at least half the share of a required one, since there is no reason to single that one out.
_PEER_SHARE = 0.5
# A shorter explanation must retain this fraction of the best surprise score, or it includes too many unaffected users.
_SHARPNESS_THRESHOLD = 0.8


def anomaly_drivers(
    events: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str] = ("platform", "country"),
) -> DataFrame:
    """Break down every alert on a count metric by each dimension separately.

    A slice's `share` is its deviation from its own `baseline`, as a fraction of the alert's total deviation. Shares
    sum to 1 within a dimension, and are negative for slices that moved in the opposite direction to the alert.
    """
    slices = (
        _aggregate_alerts_by_segment(events, users, dimensions, count_series)
        .withColumns(
            {
                "value": _select_metric_count("now"),
                "total": _select_metric_count("total"),
            }
        )
        .unpivot(
            [*_ALERT_KEY, "n", "value", "total"], list(dimensions), "dimension", "slice"
        )
        .groupBy(*_ALERT_KEY, "n", "dimension", "slice")
        .agg(*sums("value", "total"))
    )
    excess = col("n") * col("value") - col("total")
    return slices.select(
        *_ALERT_KEY,
        "dimension",
        "slice",
        "value",
        safe_divide("total", "n").alias("baseline"),
        safe_divide(
            excess, F.sum(excess).over(Window.partitionBy(*_ALERT_KEY, "dimension"))
        ).alias("share"),
    )


def anomaly_root_cause_search(
    events: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str] = ("platform", "country", "city", "origin"),
    min_explained: float = 2 / 3,
    min_surprise: float = 0.2,
) -> DataFrame:
    """Find the smallest set of slices that explains each alert, searching all subsets of `dimensions`.

    Each slice has a `share` of the alert's deviation and a `usual_share` of the traffic before the alert. It is a
    suspect if `share` is significantly above `usual_share` given normal traffic noise, so size alone is not enough.
    An explanation consists of the top suspects from one grouping set, whose combined share exceeds their usual share
    by at least `min_surprise`. Among explanations close to the best surprise score, the one with the fewest slices is
    chosen, with ties broken by higher surprise and then fewer dimensions.

    The `finding` is 'local' if the combined share reaches `min_explained`, and 'unexplained' if it falls short. An
    alert with no explanation gets a single 'evenly_spread' row with 'all' in each dimension.

    For click-through rate, the deviation is actual likes minus the likes expected at the earlier buckets' rate.
    """
    slices = _compute_slice_shares(
        _aggregate_alerts_by_segment(events, users, dimensions, alert_series),
        dimensions,
    )
    is_grand_total = col("depth") == 0
    share = col("share")
    usual_share = col("usual_share")
    meets_odds_ratio = share * (
        1 - usual_share
    ) >= _SUSPECT_MIN_ODDS_RATIO * usual_share * (1 - share)
    suspects = slices.where(
        is_grand_total
        | (
            meets_odds_ratio
            & (share - usual_share > _SUSPECT_MIN_STD_ERRORS * col("error"))
        )
    )

    grouping_window = Window.partitionBy(*_ALERT_KEY, "sliced_by")
    share_desc_window = grouping_window.orderBy(desc("share"), *dimensions)
    preceding_share = F.sum("share").over(
        share_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    finding = (
        when(is_grand_total, EVEN)
        .when(col("explained") >= min_explained, LOCAL)
        .otherwise(UNEXPLAINED)
    )
    explanations = (
        suspects.withColumn(
            "needed", coalesce(preceding_share, lit(0.0)) < min_explained
        )
        .withColumn(
            "least_needed", F.min(when(col("needed"), share)).over(grouping_window)
        )
        .where(share >= _PEER_SHARE * col("least_needed"))
        .withColumns(
            {
                "place": row_number().over(share_desc_window).cast("long"),
                "slices": count("*").over(grouping_window),
                "explained": F.sum("share").over(grouping_window),
                "surprise": F.round(
                    F.sum(share - usual_share).over(grouping_window), 9
                ),
            }
        )
        .where(is_grand_total | (col("surprise") >= min_surprise))
        .withColumn("finding", finding)
        .withColumn(
            "best", F.max("surprise").over(Window.partitionBy(*_ALERT_KEY, "finding"))
        )
    )
    is_too_broad = col("surprise") < _SHARPNESS_THRESHOLD * col("best")
    ranking_window = Window.partitionBy(*_ALERT_KEY).orderBy(
        is_grand_total,
        col("finding") != LOCAL,
        is_too_broad,
        "slices",
        desc("surprise"),
        "depth",
        "sliced_by",
    )
    return (
        explanations.withColumn("choice", rank().over(ranking_window))
        .where("choice = 1")
        .select(
            *_ALERT_KEY,
            "place",
            "sliced_by",
            *dimensions,
            "share",
            "usual_share",
            "explained",
            "finding",
        )
        .fillna(ALL, list(dimensions))
    )


def _aggregate_alerts_by_segment(
    events: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str],
    to_series: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per alert and segment, with counts for the alert bucket (`now_`) and its baseline (`total_`).

    The `squares_` columns hold each count's sum of squares over the baseline buckets before the alert.
    """
    segments = checkpoint(count_by_segment(events, users, dimensions))
    totals = segments.groupBy("source", "bucket").agg(*sums(*APP_BUCKET_SPEC.names))
    alerts = rolling_anomalies(to_series(totals)).where("is_anomaly")
    baseline_buckets = alerts.select(
        *_ALERT_KEY,
        "n",
        explode(bucket_starts_before(shift("bucket", BUCKET), DEFAULT_BASELINE)).alias(
            "covers"
        ),
    )
    is_current = col("covers") == col("bucket")
    return (
        baseline_buckets.join(
            segments.withColumnRenamed("bucket", "covers"), ["source", "covers"]
        )
        .groupBy(*_ALERT_KEY, "n", *dimensions)
        .agg(
            *(
                F.sum(when(is_current, col(name)).otherwise(0)).alias(f"now_{name}")
                for name in APP_BUCKET_SPEC.names
            ),
            *(F.sum(name).alias(f"total_{name}") for name in APP_BUCKET_SPEC.names),
            *(
                F.sum(when(~is_current, F.pow(name, 2))).alias(f"squares_{name}")
                for name in APP_BUCKET_SPEC.names
            ),
        )
    )


def _select_metric_count(prefix: str) -> Column:
    """Select the prefixed count column for the row's `metric`, falling back to likes for click-through rate."""
    cases = (
        when(col("metric") == name, col(f"{prefix}_{name}"))
        for name in APP_BUCKET_SPEC.names
    )
    return coalesce(*cases, f"{prefix}_likes")


def _compute_slice_shares(
    segment_counts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute `share`, its standard `error` and `usual_share` for every slice of every subset of the dimensions.

    Dimensions outside the grouping set are null. The error assumes a count with the variance-to-mean ratio (`clump`)
    observed across segments before the alert, and has a floor equivalent to one burst of `clump` events.
    """
    alert_window = Window.partitionBy(*_ALERT_KEY)
    is_rate = col("metric") == "ctr"
    prior_likes, prior_views = (
        F.sum(col(f"total_{name}") - col(f"now_{name}"))
        .over(alert_window)
        .cast("double")
        for name in ("likes", "views")
    )
    # Scale both deviations to whole numbers so that equal slices get equal shares regardless of summation order.
    excess = when(
        is_rate, col("now_likes") * prior_views - col("now_views") * prior_likes
    ).otherwise(col("n") * _select_metric_count("now") - _select_metric_count("total"))
    prior_count = _select_metric_count("total") - _select_metric_count("now")
    num_prior_buckets = col("n") - 1
    traffic = when(is_rate, col("total_views") - col("now_views")).otherwise(
        prior_count
    )
    sum_squared_dev = F.sum(
        _select_metric_count("squares")
        - safe_divide(F.pow(prior_count, 2), num_prior_buckets)
    ).over(alert_window)
    alert_stats = {
        **{
            f"whole_{name}": F.sum(name).over(alert_window)
            for name in ("excess", "traffic")
        },
        "scale": when(is_rate, prior_views).otherwise(num_prior_buckets),
        "level": greatest(
            F.sum(_select_metric_count("now")).over(alert_window),
            safe_divide(F.sum(prior_count).over(alert_window), num_prior_buckets),
        ),
        "clump": greatest(
            safe_divide(sum_squared_dev, F.sum(prior_count).over(alert_window)),
            lit(0.0),
        ),
    }
    usual_share = coalesce(safe_divide("traffic", "whole_traffic"), lit(0.0))
    noise_std = sqrt(col("clump") * (usual_share * col("level") + col("clump")))
    grouping_sets = [
        list(subset)
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    dimension_columns = (
        when(array_contains("used", name), col(name)).alias(name) for name in dimensions
    )
    is_grand_total = F.size("used") == 0
    # Unlike cube(), explode() preserves the partitioning by alert, so the rest of the search needs no further shuffles.
    return (
        segment_counts.withColumns({"excess": excess, "traffic": traffic})
        .withColumns(alert_stats)
        .withColumn("used", explode(lit(grouping_sets)))
        .groupBy(*_ALERT_KEY, *alert_stats, "used", *dimension_columns)
        .agg(*sums("excess", "traffic"))
        .select(
            *_ALERT_KEY,
            *dimensions,
            F.size("used").alias("depth"),
            when(is_grand_total, "none")
            .otherwise(array_join("used", ","))
            .alias("sliced_by"),
            when(is_grand_total, 1.0)
            .otherwise(safe_divide("excess", "whole_excess"))
            .alias("share"),
            safe_divide(noise_std * col("scale"), F.abs("whole_excess")).alias("error"),
            usual_share.alias("usual_share"),
        )
    )
