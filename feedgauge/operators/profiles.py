"""Time series profiling for choosing and validating alert rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from feedgauge.functions.moments import FIXED_POINT_SCALE, Moments, to_fixed_point
from feedgauge.functions.numbers import deviation_pct, safe_divide, integer_divide
from feedgauge.operators.anomalies import DEFAULT_SIGMAS
from feedgauge.operators.series import SERIES_KEY


def series_baseline(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Add the mean and sigma band of the entire series to each point, for plotting the band and spotting outliers."""
    baseline = Moments.stored()
    return series.select(
        "*", *Moments.over("value", Window.partitionBy(*keys)).columns()
    ).select(
        *series.columns,
        baseline.mean.alias("mean"),
        baseline.std.alias("std"),
        (baseline.mean - sigmas * baseline.std).alias("lower"),
        (baseline.mean + sigmas * baseline.std).alias("upper"),
        deviation_pct("value", baseline.mean).alias("deviation_pct"),
        baseline.excludes("value", sigmas).alias("is_outside"),
    )


def metric_histogram(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of each series from its minimum to its maximum, including empty bins.

    A value on an inner edge goes to the upper bin, and the last bin includes the maximum. The range of a constant
    series is padded by 0.5 on each side. Binning uses fixed-point thousandths, so rounding errors cannot move a value
    across an edge.
    """
    series_window = Window.partitionBy(*keys)
    min_units = F.min("units").over(series_window)
    max_units = F.max("units").over(series_window)
    padding = when(min_units == max_units, FIXED_POINT_SCALE // 2).otherwise(0)
    series_with_range = (
        series.where("value IS NOT NULL")
        .withColumn("units", to_fixed_point("value"))
        .withColumns(
            {"low": min_units - padding, "span": max_units - min_units + 2 * padding}
        )
    )
    assigned_bin = least(
        integer_divide((col("units") - col("low")) * bins, "span") + 1, lit(bins)
    )

    def bin_edge(index: Column) -> Column:
        return safe_divide(
            col("low") * bins + col("span") * index, lit(bins * FIXED_POINT_SCALE)
        )

    return (
        series_with_range.withColumn(
            "bin", explode(sequence(lit(1), lit(bins).cast("long")))
        )
        .groupBy(
            *keys,
            "bin",
            bin_edge(col("bin") - 1).alias("bin_low"),
            bin_edge(col("bin")).alias("bin_high"),
        )
        .agg(count_if(assigned_bin == col("bin")).alias("buckets"))
    )


def series_preview(
    series: DataFrame, keys: Sequence[str] = SERIES_KEY, head: int = 5, tail: int = 10
) -> DataFrame:
    """Return the first `head` and last `tail` points of each series, numbered chronologically within each side."""
    series_window = Window.partitionBy(*keys)
    row_num = row_number().over(series_window.orderBy("bucket")).cast("long")
    tail_offset = greatest(count("*").over(series_window) - tail, lit(0))
    return (
        series.withColumns(
            {"head": when(row_num <= head, row_num), "tail": row_num - tail_offset}
        )
        .unpivot([*keys, "bucket", "value"], ["head", "tail"], "side", "position")
        .where("position > 0")
        .select(*keys, "side", "position", "bucket", "value")
    )
