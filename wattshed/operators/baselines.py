"""Baseline control limits per sensor, computed by iterative outlier removal (sigma clipping)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.operators.joins import broadcast_if_small, join_dimension
from wattshed.operators.patterns import LIMIT_TOLERANCE
from wattshed.operators.series import find_skewed_keys
from wattshed.sources.folders import materialize
from wattshed.sources.frames import cached, union_all

BASELINE_SCHEMA = (
    "kept_count bigint, dropped_count bigint, rounds int, centre double, sigma double"
)
# Values above this magnitude are scaled down by a power of two so that their squares do not overflow.
HUGE, HUGE_UNIT = 1e140, 2.0**560


def robust_control_limits(readings: DataFrame, k: float = 3) -> DataFrame:
    """Compute each sensor's ``centre`` and ``sigma``, iteratively dropping values beyond ``k`` standard deviations.

    For a non-skewed sensor, all iterations run in a single task. Skewed sensors use distributed aggregations.
    """
    finite_readings = readings.where(is_finite("value"))
    skewed_keys = find_skewed_keys(finite_readings, "sensor_id")
    if skewed_keys is None:
        return _sigma_clip_in_tasks(finite_readings, k)
    skewed_ids = broadcast_if_small(skewed_keys.select("sensor_id"))
    non_skewed, skewed = (
        finite_readings.join(skewed_ids, "sensor_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _sigma_clip_in_tasks(non_skewed, k).unionByName(
        _sigma_clip_by_aggregation(skewed, k)
    )


def _sigma_clip_in_tasks(readings: DataFrame, k: float) -> DataFrame:
    @F.pandas_udf(BASELINE_SCHEMA)
    def baseline_udf(value_lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(values, k) for values in value_lists])

    sensor_values = readings.groupBy("sensor_id").agg(
        F.collect_list("value").alias("values")
    )
    return sensor_values.select(
        "sensor_id", baseline_udf("values").alias("baseline")
    ).select("sensor_id", "baseline.*")


def _sigma_clip(values: np.ndarray, k: float) -> tuple:
    inliers, iterations = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        scale = HUGE_UNIT if max(-inliers[0], inliers[-1]) > HUGE else 1.0
        scaled = inliers / scale
        centre, sigma = scaled.mean(), scaled.std(ddof=1)
        is_outlier = np.abs(scaled - centre) > k * sigma + LIMIT_TOLERANCE / scale
        if not is_outlier.any():
            return (
                len(inliers),
                len(values) - len(inliers),
                iterations,
                centre * scale,
                sigma * scale,
            )
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        iterations,
        inliers[0],
        0.0 if len(inliers) > 1 else None,
    )


def _sigma_clip_by_aggregation(readings: DataFrame, k: float) -> DataFrame:
    """Sigma-clip using aggregations. Inliers always form a range, so only its bounds carry over between iterations."""
    pending = materialize(
        readings.groupBy("sensor_id")
        .agg(
            F.count("*").alias("total"),
            F.percentile_approx("value", 0.5, 100).alias("median"),
        )
        .withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    )
    margin = k * F.nanvl(F.zeroifnull("sigma"), F.lit(math.inf)) + LIMIT_TOLERANCE
    new_bounds = {
        "low": F.greatest("min", F.col("centre") - margin),
        "high": F.least("max", F.col("centre") + margin),
    }
    has_outliers = (F.col("min") < F.col("low")) | (F.col("max") > F.col("high"))
    converged = []
    with cached(
        readings.groupBy("sensor_id", "value").agg(F.count("*").alias("copies"))
    ) as histogram:
        while not pending.isEmpty():
            inliers = join_dimension(histogram, pending, "sensor_id", "inner").where(
                "value BETWEEN low AND high"
            )
            sensor_stats = materialize(
                _compute_moments(inliers).withColumns(new_bounds)
            )
            converged.append(
                sensor_stats.where(~has_outliers).withColumn(
                    "rounds", F.lit(len(converged))
                )
            )
            pending = sensor_stats.where(has_outliers)
    dropped_count = (F.col("total") - F.col("kept_count")).alias("dropped_count")
    return union_all(converged).select(
        "sensor_id", "kept_count", dropped_count, "rounds", "centre", "sigma"
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Compute count, range, mean and standard deviation per sensor, centring on the median for numerical stability."""
    value, frequency = F.col("value"), F.col("copies")
    count = F.sum(frequency)
    has_variance = F.min(value) < F.max(value)

    def scaled_moments(scale: float) -> Column:
        offset = value / scale - F.col("median") / scale
        offset_sum = F.sum(frequency * offset)
        square_sum = F.sum(frequency * offset * offset)
        m2 = F.when(
            has_variance,
            F.greatest(square_sum - offset_sum * offset_sum / count, F.lit(0.0)),
        ).otherwise(0.0)
        centre = F.when(
            has_variance, (F.col("median") / scale + offset_sum / count) * scale
        ).otherwise(F.min(value))
        return F.struct(
            centre.alias("centre"),
            (F.sqrt(F.try_divide(m2, count - 1)) * scale).alias("sigma"),
        )

    moments = (
        F.when(F.max(F.abs(value)) > HUGE, scaled_moments(HUGE_UNIT))
        .otherwise(scaled_moments(1.0))
        .alias("moments")
    )
    sensor_stats = histogram.groupBy("sensor_id", "total", "median").agg(
        count.alias("kept_count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        moments,
    )
    return sensor_stats.select("*", "moments.*").drop("moments")
