"""Predict which feed users return within a week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from feedgauge.functions.periods import (
    DAY,
    DatetimeLike,
    before,
    floor_datetime,
    to_utc_date,
)
from feedgauge.models.logistic import fit_logistic_regression
from feedgauge.operators.events import (
    FEED,
    filter_valid_time_and_user,
    with_segments,
    filter_to_period,
)
from feedgauge.scratch import checkpoint

# Activity decay half-lives, in days. Using several distinguishes sustained activity from a recent burst.
_HALF_LIVES = (2, 7, 21)
_MATURE_DAYS = 21
_SEGMENTS = ("origin", "platform")
_PRIOR_USERS = 50
_L2_PENALTY = 0.001


def user_return_model(
    events: DataFrame, users: DataFrame, as_of: DatetimeLike, horizon_days: int = 7
) -> DataFrame:
    """Return `(user_id, returned, probability)` for every user active in the feed before the day of `as_of`.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff. `returned` is
    the ground truth from later events, included for evaluation only and never used in training.
    """
    cutoff = floor_datetime(as_of, DAY)
    visits = filter_valid_time_and_user(
        filter_to_period(events, before(cutoff + horizon_days * DAY))
    ).select(
        "user_id",
        (col("source") == FEED).alias("in_feed"),
        to_utc_date("time").alias("day"),
    )
    is_training = col("is_training")
    age = datediff(lit(cutoff.date()), "day") - when(
        is_training, horizon_days
    ).otherwise(0)
    behaviour_features = _build_behaviour_features()
    returned = bool_or(col("in_feed") & col("age").between(1 - horizon_days, 0))
    snapshots = (
        visits.distinct()
        .repartition("user_id")
        .withColumn("is_training", explode(lit([True, False])))
        .withColumn("age", age)
        .groupBy("user_id", "is_training")
        .agg(
            returned.alias("returned"),
            *(feature.alias(name) for name, feature in behaviour_features.items()),
        )
        .where("absence IS NOT NULL")
    )
    examples = checkpoint(with_segments(snapshots, users, _SEGMENTS))
    examples = _with_segment_lifts(examples, examples.where(is_training))
    features = [*behaviour_features, *(f"{name}_lift" for name in _SEGMENTS)]
    probability = fit_logistic_regression(
        examples.where(is_training), features, "returned", _L2_PENALTY
    )
    return examples.where(~is_training).select(
        "user_id", "returned", probability.alias("probability")
    )


def _build_behaviour_features() -> dict[str, Column]:
    """Build feature aggregates over a user's active days, where `age` is 1 for the day before the cutoff.

    The features do not keep growing with the length of history, so they are comparable between training and scoring.
    """
    in_feed, age = col("in_feed"), col("age")
    feed_age, messenger_age = (
        when(in_source & (age > 0), age) for in_source in (in_feed, ~in_feed)
    )
    tenure = when(F.max(feed_age) > _MATURE_DAYS, _MATURE_DAYS).otherwise(
        F.max(feed_age)
    )
    features = {
        "absence": log(F.min(feed_age)),
        "tenure": log(tenure),
        "came_once": count(feed_age) == 1,
    }
    for source, source_age in (("feed", feed_age), ("messenger", messenger_age)):
        for half_life in _HALF_LIVES:
            decayed_activity = coalesce(
                F.sum(F.pow(0.5, source_age / half_life)), lit(0.0)
            )
            features[f"{source}_habit_{half_life}"] = log1p(decayed_activity)
    return features


def _with_segment_lifts(examples: DataFrame, training: DataFrame) -> DataFrame:
    """Add each segment's lift over the overall training return rate, shrunk towards 0 for small segments."""
    overall_rate = training.agg(avg(col("returned").cast("double"))).first()[0] or 0.0
    lift = (count_if("returned") - overall_rate * count("*")) / (
        count("*") + _PRIOR_USERS
    )
    for name in _SEGMENTS:
        lifts = training.groupBy(name).agg(lift.alias(f"{name}_lift"))
        examples = examples.join(lifts, name, "left").fillna(0.0, [f"{name}_lift"])
    return examples
