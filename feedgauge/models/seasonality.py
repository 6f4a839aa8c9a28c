"""Seasonal traffic model, used to forecast series and estimate incident impact.

A count is modelled as a daily level times an intraday profile. The level follows a linear trend with a day-of-week
factor. Spikes are capped and outage days are excluded before averaging.

The model uses the full history. Days without events are not gap-filled, so an outlier timestamp adds one day of
buckets rather than decades.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    sequence,
    sqrt,
    unix_seconds,
    weekday,
    when,
)

from feedgauge.functions.numbers import safe_divide, relative_change
from feedgauge.functions.periods import (
    BUCKET,
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    DatetimeLike,
    Period,
    before,
    floor_datetime,
    floor_timestamp,
    seconds,
    shift,
    slot_of_day,
    to_utc_date,
)
from feedgauge.operators.events import get_time_span, filter_to_period
from feedgauge.operators.incidents import (
    filter_valid_incidents,
    with_incident_flag,
    join_incidents,
)
from feedgauge.operators.series import (
    COUNT_METRICS,
    SERIES_KEY,
    count_by_bucket,
    count_series,
    fill_missing_buckets,
    fill_missing_buckets_for_days,
)
from feedgauge.scratch import checkpoint

HALF_LIFE = 8 * WEEK

_CAP_QUANTILE = 0.95
_SMOOTHING_SLOTS = 2
_OUTAGE_LEVEL = 0.5
_LEVEL_ERROR = 0.05
# Days below this fraction of the mean daily audience are assumed to contain only outlier timestamps.
_STRAY_LEVEL = 0.05


def metric_forecast(
    events: DataFrame,
    as_of: DatetimeLike,
    horizon: timedelta = WEEK,
    half_life: timedelta = HALF_LIFE,
    coverage: float = 0.96,
) -> DataFrame:
    """Forecast each bucket of the count series, starting on the day of `as_of` and training on all earlier days.

    Day weights decay exponentially with `half_life`. The prediction interval covers the `coverage` fraction of
    historical residuals, widened for uncertainty in the level. `actual` is the value observed so far, for comparison.
    """
    start = floor_datetime(as_of, DAY)
    is_past = col("bucket") < lit(start)
    counts = checkpoint(
        count_by_bucket(filter_to_period(events, before(start + horizon)))
    )
    history = fill_missing_buckets_for_days(
        counts, counts.where(is_past).select(to_utc_date("bucket").alias("day"))
    )
    series = count_series(
        history.union(fill_missing_buckets(counts, Period(start, start + horizon)))
    )
    forecast = col("forecast")
    noise_scale = sqrt(forecast + 1)
    scaled_residual = when(
        col("own_level").isNotNull(), (col("known") - forecast) / noise_scale
    )
    residual_quantiles = percentile(
        scaled_residual, [(1 - coverage) / 2, (1 + coverage) / 2]
    ).over(Window.partitionBy(*SERIES_KEY))
    lower_quantile = least(col("tails")[0], lit(0))
    upper_quantile = greatest(col("tails")[1], lit(0))
    return (
        with_expected_traffic(
            series.withColumn("known", when(is_past, col("value"))), half_life
        )
        .withColumn("forecast", col("usual_level") * col("shape"))
        .withColumn("tails", residual_quantiles)
        .where(~is_past)
        .select(
            *SERIES_KEY,
            "bucket",
            col("value").alias("actual"),
            forecast,
            greatest(
                forecast * (1 - _LEVEL_ERROR) + lower_quantile * noise_scale, lit(0.0)
            ).alias("lower"),
            (forecast * (1 + _LEVEL_ERROR) + upper_quantile * noise_scale).alias(
                "upper"
            ),
        )
    )


def incident_impact_estimate(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate each incident's impact on each count metric of its source, over the buckets it overlaps.

    `expected` is fitted on buckets outside all incidents and scaled to the level of the incident's day. `impact` is
    `actual` minus `expected`; for `active_users` its unit is user-buckets. `margin` is three standard errors of the
    baseline noise, and an impact within it is not significant. Incidents without a valid period are excluded.

    Outside the time span of the events, an outage is indistinguishable from missing data. Such buckets are counted
    in `unpriced_buckets`, and an incident with only such buckets gets null estimates.
    """
    counts = checkpoint(count_by_bucket(events))
    filled = fill_missing_buckets_for_days(
        counts, _select_impact_days(counts, labels)
    ).where(get_time_span(counts, "bucket").holds("bucket"))
    buckets = with_incident_flag(filled, labels)
    series = count_series(buckets).withColumn(
        "known", when(~col("is_incident"), col("value"))
    )
    expected = col("expected")
    impact = col("actual") - col("expected")
    # The median squared error of a normal variable is 0.455 times its variance. It is robust to unlabelled incidents.
    squared_error = F.pow(col("known") - expected, 2) / (expected + 1)
    dispersion = greatest(
        median(squared_error).over(Window.partitionBy(*SERIES_KEY)) / 0.455, lit(1.0)
    )
    fitted = (
        with_expected_traffic(series)
        .withColumn("expected", coalesce("own_level", "usual_level") * col("shape"))
        .withColumn("variance", dispersion * (expected + 1))
    )
    incident_totals = (
        join_incidents(fitted, labels)
        .where("incident_id IS NOT NULL")
        .groupBy("incident_id", *SERIES_KEY)
        .agg(
            count("*").alias("buckets"),
            F.sum("value").alias("actual"),
            F.sum("expected").alias("expected"),
            (3 * sqrt(F.sum("variance"))).alias("margin"),
        )
    )
    return (
        _build_incident_series(labels)
        .join(incident_totals, ["incident_id", *SERIES_KEY], "left")
        .fillna(0, ["buckets"])
        .withColumns(
            {
                "impact": impact,
                "relative_impact": relative_change("actual", "expected"),
                "is_significant": F.abs(impact) > col("margin"),
                "unpriced_buckets": col("length") - col("buckets"),
            }
        )
        .drop("length")
    )


def with_expected_traffic(
    series: DataFrame, half_life: timedelta | None = None
) -> DataFrame:
    """Fit the model to the non-null `known` values of gap-filled days, weighted by recency if `half_life` is set.

    Adds `shape` (the bucket's intraday profile value), `usual_level` (the daily level predicted from trend and weekday)
    and `own_level` (the observed daily level, null for outage days and days where most buckets are not known).
    """
    known = col("known")
    cap = percentile(known, _CAP_QUANTILE).over(
        Window.partitionBy(*SERIES_KEY, slot_of_day("bucket", HOUR))
    )
    day_has_traffic = F.max(known).over(Window.partitionBy(*SERIES_KEY, "day")) > 0
    latest_known_day = F.max(when(known.isNotNull(), col("day"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    weight = (
        lit(1.0) if half_life is None else F.pow(0.5, F.abs("age") / (half_life / DAY))
    )
    points = checkpoint(
        series.withColumns(
            {"day": to_utc_date("bucket"), "slot": slot_of_day("bucket")}
        )
        .repartition(*SERIES_KEY)
        .withColumn("known", when(day_has_traffic, known))
        .withColumn("capped", when(known.isNotNull(), least(known, cap)))
        .withColumn("age", datediff(latest_known_day, "day"))
        .withColumn("weight", weight)
    )
    points_with_profile = points.join(
        _fit_intraday_profile(points), [*SERIES_KEY, "slot"]
    )
    return points_with_profile.join(
        _fit_daily_levels(points_with_profile), [*SERIES_KEY, "day"]
    ).drop("day", "slot", "capped", "age", "weight")


def _fit_intraday_profile(points: DataFrame) -> DataFrame:
    smoothing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("slot")
        .rowsBetween(-_SMOOTHING_SLOTS, _SMOOTHING_SLOTS)
    )
    slot_means = points.groupBy(*SERIES_KEY, "slot").agg(
        _weighted_mean(col("capped")).alias("shape")
    )
    return slot_means.withColumn(
        "shape", coalesce(avg("shape").over(smoothing_window), lit(0.0))
    )


def _fit_daily_levels(points_with_profile: DataFrame) -> DataFrame:
    is_known = col("capped").isNotNull()
    level = when(
        avg(is_known.cast("int")) > 0.5,
        safe_divide(F.sum("capped"), F.sum(when(is_known, col("shape")))),
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    weekday_window = Window.partitionBy(*SERIES_KEY, weekday("day"))
    observed_level = col("own_level")
    offset = col("offset")
    age_variance = _weighted_mean(
        when(observed_level.isNotNull(), offset * offset), series_window
    )
    slope = when(
        age_variance > 1e-9,
        _weighted_mean(offset * observed_level, series_window) / age_variance,
    ).otherwise(0.0)
    weekday_factor = coalesce(
        median(safe_divide(observed_level, "trend")).over(weekday_window), lit(1.0)
    )
    return (
        points_with_profile.groupBy(*SERIES_KEY, "day", "age", "weight")
        .agg(level.alias("own_level"))
        .withColumn(
            "own_level",
            when(
                observed_level
                > _OUTAGE_LEVEL * median(observed_level).over(series_window),
                observed_level,
            ),
        )
        .withColumn(
            "offset",
            col("age")
            - _weighted_mean(
                when(observed_level.isNotNull(), col("age")), series_window
            ),
        )
        .withColumn(
            "trend",
            greatest(
                _weighted_mean(observed_level, series_window) + slope * offset, lit(0.0)
            ),
        )
        .select(
            *SERIES_KEY,
            "day",
            "own_level",
            (col("trend") * weekday_factor).alias("usual_level"),
        )
    )


def _weighted_mean(value: Column, window: WindowSpec | None = None) -> Column:
    totals = F.sum(value * col("weight")), F.sum(when(value.isNotNull(), col("weight")))
    return safe_divide(
        *(total if window is None else total.over(window) for total in totals)
    )


def _select_impact_days(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the days with events, plus any incident days between the first and last day of real traffic."""
    days = counts.groupBy(to_utc_date("bucket").alias("day")).agg(
        F.sum("active_users").alias("audience")
    )
    (mean_audience,) = days.agg(avg("audience")).first()
    if mean_audience is None:
        return days
    first_day, last_day = (
        days.where(col("audience") >= _STRAY_LEVEL * mean_audience)
        .agg(F.min("day"), F.max("day"))
        .first()
    )
    start_day = greatest(to_utc_date("started_at"), lit(first_day))
    end_day = least(to_utc_date("ended_at"), lit(last_day))
    incident_days = (
        filter_valid_incidents(labels)
        .where(start_day <= end_day)
        .select(explode(sequence(start_day, end_day)))
    )
    return days.select("day").union(incident_days)


def _build_incident_series(labels: DataFrame) -> DataFrame:
    """Return one row per valid incident and count metric of its source, with the incident's `length` in buckets."""
    metrics = coalesce(
        *(
            when(col("source") == source, lit(list(names)))
            for source, names in COUNT_METRICS.items()
        )
    )
    first_bucket, last_bucket = (
        unix_seconds(floor_timestamp(time))
        for time in ("started_at", shift("ended_at", -MICROSECOND))
    )
    length = (
        ((last_bucket - first_bucket) / seconds(BUCKET) + 1)
        .cast("long")
        .alias("length")
    )
    return filter_valid_incidents(labels).select(
        "incident_id", "source", explode(metrics).alias("metric"), length
    )
