"""Backtest detectors and alert settings against labelled incidents."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from feedgauge.functions.moments import Moments
from feedgauge.functions.periods import BUCKET, DAY, seconds, shift
from feedgauge.operators.anomalies import with_variable_baselines
from feedgauge.operators.events import SOURCES

_BIN_GROWTH_FACTOR = 100
_BIN_SECONDS = [seconds(DAY) * _BIN_GROWTH_FACTOR**level for level in range(3)]


def filter_valid_incidents(labels: DataFrame) -> DataFrame:
    """Keep incidents that have a known source and end after they start."""
    return labels.where(
        col("source").isin(*SOURCES) & (col("ended_at") > col("started_at"))
    )


def join_incidents(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Match `(source, bucket)` rows to each overlapping incident, also emitting rows with a null `incident_id`.

    This is a range join implemented as a binned equi-join. Each incident is exploded into the time bins it overlaps,
    using the smallest width that keeps the bin count low. Each bucket is joined on its own bin at every width, and
    yields a null `incident_id` for each width without a match.
    """
    start = unix_seconds("started_at")
    end = unix_seconds("ended_at")
    candidate_widths = (
        when(end - start <= width * _BIN_GROWTH_FACTOR, width) for width in _BIN_SECONDS
    )
    bins = sequence(floor(start / col("width")), floor(end / col("width")))
    binned_incidents = (
        filter_valid_incidents(labels)
        .withColumn("width", coalesce(*candidate_widths, lit(_BIN_SECONDS[-1])))
        .select(
            "incident_id",
            "source",
            "width",
            explode(bins).alias("bin"),
            "started_at",
            "ended_at",
        )
        .withColumnsRenamed({"source": "filed_source", "width": "filed_width"})
    )
    join_conditions = [
        col("source") == col("filed_source"),
        col("width") == col("filed_width"),
        floor(unix_seconds("bucket") / col("width")) == col("bin"),
        col("bucket") < col("ended_at"),
        shift("bucket", BUCKET) > col("started_at"),
    ]
    exploded_buckets = buckets.withColumn(
        "width", _explode_literals(_BIN_SECONDS, "bigint")
    )
    return exploded_buckets.join(binned_incidents, join_conditions, "left").select(
        *buckets.columns, "incident_id"
    )


def with_incident_flag(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_incident` to distinct `(source, bucket)` rows, set to true if any incident overlaps the bucket."""
    is_incident = count("incident_id") > 0
    return (
        join_incidents(buckets, labels)
        .groupBy(buckets.columns)
        .agg(is_incident.alias("is_incident"))
    )


def detector_backtest(
    series: DataFrame,
    labels: DataFrame,
    sigmas: Sequence[float] = (2.5, 3.0, 4.0),
    baseline_hours: Sequence[int] = (6, 24, 168),
) -> DataFrame:
    """Evaluate each combination of sigma threshold and baseline length per source, over the full history.

    `confirmed` counts the `alerted` buckets that overlap an incident, and `caught` counts the `incidents` that overlap
    an alerted bucket.
    """
    grid_keys = ["source", "sigmas", "baseline_hours"]
    exploded_sigmas = _explode_literals(sigmas, "double")
    exploded_hours = _explode_literals(baseline_hours, "bigint")
    alerts = (
        with_variable_baselines(series.withColumn("baseline_hours", exploded_hours))
        .withColumn("sigmas", exploded_sigmas)
        .where(Moments.stored().excludes("value", col("sigmas")))
        .select(*grid_keys, "bucket")
    )
    alert_counts = (
        join_incidents(alerts, labels)
        .groupBy(grid_keys)
        .agg(
            count_distinct("bucket").alias("alerted"),
            count_distinct(when(col("incident_id").isNotNull(), col("bucket"))).alias(
                "confirmed"
            ),
            count_distinct("incident_id").alias("caught"),
        )
    )
    param_grid = (
        series.sparkSession.range(1)
        .select(_explode_literals(SOURCES, "string").alias("source"))
        .withColumn("sigmas", exploded_sigmas)
        .withColumn("baseline_hours", exploded_hours)
    )
    incident_counts = (
        filter_valid_incidents(labels)
        .groupBy("source")
        .agg(count("*").alias("incidents"))
    )
    return (
        param_grid.join(alert_counts, grid_keys, "left")
        .join(incident_counts, "source", "left")
        .select(*grid_keys, "alerted", "confirmed", "incidents", "caught")
        .fillna(0)
    )


def incident_detection_delay(
    detector_results: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Compute the time to detection per detector and incident, since a late alert is nearly as bad as a missed one.

    `detector_results` maps each detector's name to its `(source, bucket, is_anomaly)` rows. An alert fires at the end
    of its bucket; `alerted_at` and `delay_minutes` are null if no alerted bucket overlaps the incident.
    """
    alerts = reduce(
        DataFrame.union,
        (
            df.where("is_anomaly").select(lit(name), "source", "bucket")
            for name, df in detector_results.items()
        ),
    ).toDF("detector", "source", "bucket")
    first_alerts = (
        join_incidents(alerts, labels)
        .groupBy("incident_id", "detector")
        .agg(shift(F.min("bucket"), BUCKET).alias("alerted_at"))
    )
    delay_minutes = (unix_micros("alerted_at") - unix_micros("started_at")) / 60e6
    return (
        filter_valid_incidents(labels)
        .withColumn("detector", _explode_literals(list(detector_results), "string"))
        .join(first_alerts, ["incident_id", "detector"], "left")
        .select(
            "incident_id",
            "detector",
            "source",
            "started_at",
            "alerted_at",
            delay_minutes.alias("delay_minutes"),
        )
    )


def _explode_literals(values: Sequence, element_type: str) -> Column:
    return explode(lit(list(values)).cast(f"array<{element_type}>"))
