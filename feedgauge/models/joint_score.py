"""Detect multivariate anomalies: buckets whose counts are jointly unusual, even if each looks normal on its own."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, covar_samp, expr, lit, when

from feedgauge.functions.periods import HOUR, DatetimeLike, before, slot_of_day
from feedgauge.operators.series import COUNT_METRICS, count_by_bucket
from feedgauge.scratch import checkpoint

# The chi-squared quantile (five degrees of freedom) with the same tail probability as a two-sided three-sigma test.
THRESHOLD = 18.2

_SOURCE_METRIC_PAIRS = [
    (source, metric) for source, metrics in COUNT_METRICS.items() for metric in metrics
]
_AXES = range(len(_SOURCE_METRIC_PAIRS))


def joint_anomaly_score(
    events: DataFrame, training_end: DatetimeLike, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each bucket from `training_end` onwards by the squared Mahalanobis distance of its five counts.

    Means and covariances are estimated per hour of day. Adding 1 to each variance keeps the covariance matrix
    invertible when a count is constant. The score is null if the hour has fewer than two training buckets.
    """
    features_df = checkpoint(
        count_by_bucket(events)
        .groupBy("bucket", slot_of_day("bucket", HOUR).alias("hour"))
        .agg(
            *(
                F.sum(when(col("source") == source, col(metric)).otherwise(0)).alias(
                    f"x{i}"
                )
                for i, (source, metric) in enumerate(_SOURCE_METRIC_PAIRS)
            )
        )
    )
    is_training = before(training_end).holds("bucket")
    hourly_stats_df = (
        features_df.where(is_training)
        .groupBy("hour")
        .agg(
            count("*").alias("trained_on"),
            *(avg(f"x{i}").alias(f"mean{i}") for i in _AXES),
            *(
                (covar_samp(f"x{i}", f"x{j}") + int(i == j)).alias(f"cov{i}{j}")
                for i, j in combinations_with_replacement(_AXES, 2)
            ),
        )
    )
    centred_df = (
        features_df.where(~is_training)
        .join(hourly_stats_df, "hour", "left")
        .withColumns({f"x{i}": col(f"x{i}") - col(f"mean{i}") for i in _AXES})
    )
    score = sum(expr(f"x{i} * x{i} / cov{i}{i}") for i in _AXES)
    return _decorrelate(centred_df).select(
        "bucket",
        coalesce("trained_on", lit(0)).alias("trained_on"),
        score.alias("score"),
        coalesce(score > threshold, lit(False)).alias("is_anomaly"),
    )


def _decorrelate(df: DataFrame) -> DataFrame:
    """Use Gaussian elimination to remove from each feature, and its variance, the part explained by earlier features."""
    for k in _AXES[:-1]:
        remaining_axes = _AXES[k + 1 :]
        residuals = {
            f"x{i}": expr(f"x{i} - cov{k}{i} / cov{k}{k} * x{k}")
            for i in remaining_axes
        }
        covariances = {
            f"cov{i}{j}": expr(f"cov{i}{j} - cov{k}{i} / cov{k}{k} * cov{k}{j}")
            for i, j in combinations_with_replacement(remaining_axes, 2)
        }
        df = df.withColumns(residuals | covariances)
    return df
