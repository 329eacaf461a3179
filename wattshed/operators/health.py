"""Equipment health: a daily index per station and remaining useful life estimates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.sensors import has_station_id, is_flagged, extract_station_id
from wattshed.functions.times import DAY, EPOCH, to_utc, utc_day
from wattshed.operators.bands import check_tolerance

# Slopes up to this magnitude, in index points per day, are floating-point noise and treated as zero.
FLAT_SLOPE = 1e-9


def _health_counts(is_usable: Column, is_good: Column) -> list[Column]:
    return [
        F.count_if(is_usable).alias("usable_count"),
        F.count_if(is_usable & is_good).alias("good_count"),
    ]


def band_counts() -> list[Column]:
    """Return ``usable_count`` and ``good_count`` (in band, unflagged) aggregates for tolerance-checked readings."""
    out_of_band = F.col("out_of_band")
    return _health_counts(out_of_band.isNotNull(), ~out_of_band & ~is_flagged())


def health_index() -> Column:
    return F.try_divide(100.0 * F.col("good_count"), "usable_count").alias(
        "health_index"
    )


def _daily_health(readings: DataFrame, count_aggs: list[Column]) -> DataFrame:
    return (
        readings.where(has_station_id())
        .groupBy(extract_station_id(), utc_day())
        .agg(*count_aggs)
        .select("*", health_index())
    )


def equipment_health(readings: DataFrame, types: DataFrame) -> DataFrame:
    """Compute ``health_index`` per station and UTC day: the percentage of usable readings in band and unflagged.

    A reading is usable if it is finite and of a known type. The index is null for days with no usable readings.
    """
    return _daily_health(check_tolerance(readings, types), band_counts())


def reported_health(readings: DataFrame) -> DataFrame:
    """Like :func:`equipment_health`, but use only the reported quality flags, so no tolerance bands are needed."""
    return _daily_health(readings, _health_counts(F.lit(True), ~is_flagged()))


def remaining_useful_life(
    health: DataFrame, as_of: datetime, threshold: float = 50
) -> DataFrame:
    """Estimate days until each station's linear health trend falls to ``threshold``; null unless it is declining."""
    days_from_as_of = F.unix_date("day") - (to_utc(as_of) - EPOCH) / DAY
    raw_slope = F.regr_slope("health_index", days_from_as_of)
    slope = F.when(F.abs(raw_slope) <= FLAT_SLOPE, 0.0).otherwise(raw_slope)
    trends = (
        health.where(F.col("health_index").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("day_count"),
            slope.alias("slope_per_day"),
            (F.avg("health_index") - slope * F.avg(days_from_as_of)).alias(
                "fitted_health"
            ),
        )
    )
    daily_decline = -F.col("slope_per_day")
    days_left = F.greatest(
        F.try_divide(F.col("fitted_health") - threshold, daily_decline), F.lit(0.0)
    )
    return trends.withColumn("days_left", F.when(daily_decline > 0, days_left))
