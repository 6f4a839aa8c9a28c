"""Table-driven alert rules, each with its own series, sigma threshold, baseline length and channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from feedgauge.functions.moments import Moments
from feedgauge.functions.periods import HOUR
from feedgauge.operators.anomalies import (
    DEFAULT_BASELINE,
    DEFAULT_SIGMAS,
    with_variable_baselines,
)
from feedgauge.operators.series import ALERT_METRICS, SERIES_KEY, is_known_series


def validate_rules(rules: DataFrame) -> DataFrame:
    """Apply defaults and add a `reason` column with the validation error, or null if the rule is valid."""
    # Spark orders NaN above infinity, so the upper bound rejects both.
    has_valid_sigmas = (col("sigmas") > 0) & (col("sigmas") < float("inf"))
    reason = (
        when(
            ~coalesce(is_known_series(ALERT_METRICS), lit(False)),
            "source and metric name no series",
        )
        .when(~has_valid_sigmas, "sigmas is not positive and finite")
        .when(col("baseline_hours") <= 0, "baseline_hours is not positive")
    )
    defaults = {"sigmas": DEFAULT_SIGMAS, "baseline_hours": DEFAULT_BASELINE // HOUR}
    rules_with_defaults = rules.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )
    return rules_with_defaults.withColumn("reason", reason)


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that fail validation, each with its `reason`."""
    return validate_rules(rules).where("reason IS NOT NULL")


def rule_driven_alerts(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate each valid rule on every bucket of its series and return alerts with their channel and dashboard URL.

    Baselines are computed once for all rules with the same series and baseline length.
    """
    valid_rules = validate_rules(rules).where("reason IS NULL")
    baseline_key = [*SERIES_KEY, "baseline_hours"]
    series_with_baselines = with_variable_baselines(
        series.join(valid_rules.select(baseline_key).distinct(), list(SERIES_KEY))
    )
    baseline = Moments.stored()
    return (
        series_with_baselines.join(valid_rules, baseline_key)
        .where(baseline.excludes("value", col("sigmas")))
        .select(
            "rule_id",
            "bucket",
            "value",
            baseline.mean.alias("mean"),
            "channel",
            "dashboard_url",
        )
    )
