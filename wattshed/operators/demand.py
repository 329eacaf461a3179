"""Demand analytics: totals, daily profile, peaks, temperature response and published forecast accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.functions.times import (
    HOUR,
    bucket_index,
    to_wall_clock,
    utc_day,
    utc_hour,
)
from wattshed.operators.generation import hourly_station_generation
from wattshed.operators.joins import join_dimension
from wattshed.sources.folders import materialize

# Local time zone of the grid's consumers.
GRID_TIME_ZONE = "America/Chicago"


def hourly_region_demand(demand: DataFrame) -> DataFrame:
    """Average the finite ``demand_mw`` samples per region and UTC hour. Hours with none are omitted."""
    finite_demand = demand.where(is_finite("demand_mw"))
    return finite_demand.groupBy("region", utc_hour()).agg(
        F.avg("demand_mw").alias("demand_mw")
    )


def hourly_system_demand(regional_demand: DataFrame) -> DataFrame:
    """Aggregate :func:`hourly_region_demand` to system-wide ``demand_mw`` and ``region_count`` per hour."""
    return regional_demand.groupBy("hour").agg(
        F.sum("demand_mw").alias("demand_mw"), F.count("*").alias("region_count")
    )


def demand_vs_generation(demand: DataFrame, generation: DataFrame) -> DataFrame:
    """Return system demand, generation and surplus per hour. Missing demand or generation is null, never 0."""
    system_generation = (
        hourly_station_generation(generation.where(is_finite("generation_mw")))
        .groupBy("hour")
        .agg(
            F.sum("generation_mw").alias("generation_mw"),
            F.count("*").alias("station_count"),
        )
    )
    return (
        hourly_system_demand(hourly_region_demand(demand))
        .join(system_generation, "hour", "full")
        .select(
            "hour",
            "demand_mw",
            "generation_mw",
            (F.col("generation_mw") - F.col("demand_mw")).alias("surplus_mw"),
            F.zeroifnull("region_count").alias("region_count"),
            F.zeroifnull("station_count").alias("station_count"),
        )
    )


def demand_profile(demand: DataFrame, time_zone: str = GRID_TIME_ZONE) -> DataFrame:
    """Compute mean demand, peak demand and load factor (mean / peak) per region and local hour of day."""
    local_hour = F.pmod(
        bucket_index(to_wall_clock("time", time_zone), HOUR), F.lit(24)
    ).cast("int")
    return (
        demand.where(is_finite("demand_mw"))
        .groupBy("region", local_hour.alias("local_hour"))
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("demand_mw").alias("mean_mw"),
            F.max("demand_mw").alias("peak_mw"),
        )
        .withColumn("load_factor", F.try_divide("mean_mw", "peak_mw"))
    )


def coincident_peaks(demand: DataFrame) -> DataFrame:
    """Return each day's system peak hour, with each region's share of that peak and its own daily peak.

    Demand is compared at 3 decimal places so that floating-point error does not break ties. Ties go to the
    earliest hour.
    """
    regional_demand = materialize(hourly_region_demand(demand))
    peak = F.min_by(
        F.struct("hour", "demand_mw"), F.struct(-F.round("demand_mw", 3), "hour")
    )
    daily_peaks = (
        hourly_system_demand(regional_demand)
        .groupBy(utc_day("hour"))
        .agg(peak["hour"].alias("peak_hour"), peak["demand_mw"].alias("system_peak_mw"))
    )
    coincident_mw = F.max(
        F.when(F.col("hour") == F.col("peak_hour"), F.col("demand_mw"))
    )
    return (
        join_dimension(regional_demand.select("*", utc_day("hour")), daily_peaks, "day")
        .groupBy("day", "region", "peak_hour", "system_peak_mw")
        .agg(
            coincident_mw.alias("coincident_mw"),
            F.try_divide(coincident_mw, "system_peak_mw").alias("share"),
            F.max("demand_mw").alias("own_peak_mw"),
        )
    )


def forecast_accuracy(demand: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE of the grid operator's published forecast, per region and UTC day."""
    error = F.col("forecast_demand_mw") - F.col("demand_mw")
    return (
        demand.where(is_finite("demand_mw") & is_finite("forecast_demand_mw"))
        .groupBy("region", utc_day())
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("demand_mw").alias("mean_demand_mw"),
            F.avg("forecast_demand_mw").alias("mean_forecast_mw"),
            F.avg(F.abs(error)).alias("mae_mw"),
            F.sqrt(F.avg(error * error)).alias("rmse_mw"),
            (100 * F.avg(F.abs(F.try_divide(error, "demand_mw")))).alias(
                "mape_percent"
            ),
        )
    )


def temperature_response(demand: DataFrame) -> DataFrame:
    """Fit a linear regression of demand on temperature per region; null with fewer than two distinct temperatures."""
    load = F.col("demand_mw")
    temperature = F.col("temperature_c")
    # Comparing min and max detects constant columns exactly, whereas variance is subject to rounding error.
    can_fit = F.min(temperature) < F.max(temperature)
    is_constant_load = F.min(load) == F.max(load)
    slope = F.when(is_constant_load, 0.0).otherwise(F.regr_slope(load, temperature))
    intercept = F.when(is_constant_load, F.min(load)).otherwise(
        F.regr_intercept(load, temperature)
    )
    return (
        demand.where(is_finite(load) & is_finite(temperature))
        .groupBy("region")
        .agg(
            F.count("*").alias("sample_count"),
            F.when(can_fit, slope).alias("mw_per_degree"),
            F.when(can_fit, intercept).alias("mw_at_zero"),
            F.when(can_fit & ~is_constant_load, F.regr_r2(load, temperature)).alias(
                "r_squared"
            ),
        )
    )
