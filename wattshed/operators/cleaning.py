"""Cleaning of raw readings: validation, deduplication, gap interpolation and downsampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.times import HOUR, bucket_index, bucket_start, time_bucket
from wattshed.operators.bands import check_tolerance
from wattshed.operators.constraints import conform
from wattshed.operators.ranking import first_per_key
from wattshed.operators.series import Series
from wattshed.sources.tables import CLEAN_READINGS, SENSOR_READINGS


def reading_dedup_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order for deduplicating readings by sensor and time: lowest flag, then lowest value."""
    return [F.asc_nulls_last("quality_flag"), F.asc("value"), *map(F.asc, tie_breakers)]


def sensor_series(readings: DataFrame, *extra_cols: str) -> Series:
    """Build each sensor's deduplicated time series of finite readings. ``extra_cols`` are retained and break ties."""
    finite_readings = readings.where(is_finite("value")).select(
        "sensor_id", "time", "value", "quality_flag", *extra_cols
    )
    return Series.by_time(
        finite_readings, "sensor_id", reading_dedup_order(*extra_cols)
    )


def with_rejection_reason(readings: DataFrame) -> DataFrame:
    """Conform readings to the raw table schema and add the rejection ``reason``, which is null for valid rows."""
    reason = (
        F.when(F.col("value").isNull(), "value_null")
        .when(~is_finite("value"), "value_not_finite")
        .otherwise(F.get("violations", 0))
    )
    return (
        conform(readings, SENSOR_READINGS)
        .withColumn("reason", reason)
        .drop("violations")
    )


def invalid_readings(readings: DataFrame) -> DataFrame:
    return with_rejection_reason(readings).where(F.col("reason").isNotNull())


def validated_readings(readings: DataFrame, reading_types: DataFrame) -> DataFrame:
    """Deduplicate valid readings by sensor and time and check tolerance. Anomalies are retained for the detectors."""
    valid = (
        with_rejection_reason(readings)
        .where(F.col("reason").isNull())
        .select(*CLEAN_READINGS.schema.names)
    )
    return check_tolerance(
        first_per_key(valid, CLEAN_READINGS.key, reading_dedup_order("reading_type")),
        reading_types,
    )


def interpolate_gaps(
    readings: DataFrame, step: timedelta = HOUR, max_gap: int = 6
) -> DataFrame:
    """Resample each sensor to a mean per ``step`` and linearly interpolate gaps of up to ``max_gap`` steps.

    Longer gaps are left unfilled and nothing is extrapolated. The window runs over the resampled means, so even a
    skewed sensor has at most one row per step.
    """
    resampled = (
        sensor_series(readings)
        .rows.groupBy("sensor_id", bucket_index("time", step).alias("step"))
        .agg(F.avg("value").alias("mean"))
    )
    window = Window.partitionBy("sensor_id").orderBy("step")
    with_next = resampled.withColumns(
        {
            "next_mean": F.lead("mean").over(window),
            "distance": F.lead("step").over(window) - F.col("step"),
        }
    )
    mean = F.col("mean")
    distance = F.col("distance")
    offset = F.col("offset")
    steps_to_fill = F.when(distance <= max_gap + 1, distance - 1).otherwise(0)
    interpolated = mean + (F.col("next_mean") - mean) * offset / distance
    return with_next.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), steps_to_fill))
    ).select(
        "sensor_id",
        bucket_start(F.col("step") + offset, step).alias("hour"),
        F.when(offset > 0, interpolated).otherwise(mean).alias("value"),
        (offset > 0).alias("is_interpolated"),
    )


def downsample(readings: DataFrame, width: timedelta = 6 * HOUR) -> DataFrame:
    """Keep each sensor's first, last, minimum and maximum reading per bucket (M4; Jugel et al., 2014).

    A line chart with one pixel column per bucket renders the same from these points as from the full series.
    """
    time, value = F.col("time"), F.col("value")
    point = F.struct(time, value)
    m4_points = F.array(
        F.struct(F.min(time).alias("time"), F.min_by(value, time).alias("value")),
        F.struct(F.max(time).alias("time"), F.max_by(value, time).alias("value")),
        F.min_by(point, F.struct(value, time)),
        F.min_by(point, F.struct(-value, time)),
    )
    buckets = (
        sensor_series(readings)
        .rows.groupBy("sensor_id", time_bucket(time, width).alias("bucket_start"))
        .agg(F.array_distinct(m4_points).alias("picks"))
    )
    return buckets.select("*", F.inline("picks")).select(
        "sensor_id", "time", "bucket_start", "value"
    )
