"""Generation data quality checks, fuel mix, carbon accounting and wind performance.

Totals are sums of per-station hourly means, so stations are weighted equally regardless of how often they
report. The mean output in MW over one hour equals that hour's energy in MWh.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import (
    decimal_product,
    finite_or_null,
    is_finite,
    ratio_if_positive,
)
from wattshed.functions.times import utc_day, utc_hour
from wattshed.operators.joins import join_dimension
from wattshed.operators.rollups import UNKNOWN
from wattshed.operators.weather import with_weather
from wattshed.sources.folders import materialize

# Expected capacity factor range by station type.
CAPACITY_FACTOR_BANDS = {"hydro": (0.70, 0.95), "wind": (0.20, 0.45)}
# Exclusive lower (hydro) and upper (wind) bounds on a station's mean capacity factor.
HYDRO_MEAN_FLOOR = 0.65
WIND_MEAN_CEILING = 0.5
# Maximum plausible output, as a multiple of the registered capacity.
CAPACITY_MARGIN = 1.2
CLEAN_TYPES = ("hydro", "wind", "solar")


def hourly_station_generation(generation: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the mean finite ``generation_mw`` and any ``extra_aggs`` per station and UTC hour."""
    mean_output = F.avg(finite_or_null("generation_mw")).alias("generation_mw")
    return generation.groupBy("station_id", utc_hour()).agg(mean_output, *extra_aggs)


def check_generation(
    generation: DataFrame, stations: DataFrame, margin: float = CAPACITY_MARGIN
) -> DataFrame:
    """Add ``factor_out_of_band`` and ``over_capacity`` flags, each null if its value or limit is unavailable."""
    limit = decimal_product(F.lit(margin), finite_or_null("capacity_mw")).alias(
        "limit_mw"
    )
    band_checks = [
        F.when(
            F.col("station_type") == station_type,
            ~finite_or_null("capacity_factor").between(low, high),
        )
        for station_type, (low, high) in CAPACITY_FACTOR_BANDS.items()
    ]
    return join_dimension(
        generation, stations.select("station_id", "station_type", limit), "station_id"
    ).select(
        *generation.columns,
        F.coalesce(*band_checks).alias("factor_out_of_band"),
        (finite_or_null("generation_mw") > F.col("limit_mw")).alias("over_capacity"),
    )


def capacity_factor_summary(generation: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each reporting station's mean capacity factor, with an ``as_expected`` flag for hydro and wind."""
    factor = finite_or_null("capacity_factor")
    station_means = generation.groupBy("station_id").agg(
        F.count(factor).alias("sample_count"), F.avg(factor).alias("mean_factor")
    )
    # Round so that floating-point summation error cannot flip the result for a mean exactly on a bound.
    mean = F.round("mean_factor", 12)
    station_type = F.col("station_type")
    as_expected = F.when(station_type == "hydro", mean > HYDRO_MEAN_FLOOR).when(
        station_type == "wind", mean < WIND_MEAN_CEILING
    )
    return join_dimension(
        station_means, stations.select("station_id", "station_type"), "station_id"
    ).select(
        "station_id",
        "station_type",
        "sample_count",
        "mean_factor",
        as_expected.alias("as_expected"),
    )


def generation_mix(generation: DataFrame) -> DataFrame:
    """Return hourly output and share by fuel type, assigning each station one lowercased fuel type per hour."""
    fuel = F.coalesce(F.min(F.lower("fuel_type")), F.lit(UNKNOWN)).alias("fuel_type")
    by_fuel = (
        hourly_station_generation(generation.where(is_finite("generation_mw")), fuel)
        .groupBy("hour", "fuel_type")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("generation_mw").alias("generation_mw"),
        )
    )
    hour_total = F.sum("generation_mw").over(Window.partitionBy("hour"))
    return by_fuel.withColumn("share", F.try_divide("generation_mw", hour_total))


def _station_hour_emissions(generation: DataFrame) -> DataFrame:
    """Aggregate output and emissions per station and hour, deduplicating rows to avoid double counting."""
    emissions = finite_or_null("emissions_tons")
    return hourly_station_generation(
        generation.distinct(),
        F.sum(emissions).alias("emissions_tons"),
        F.count_if(emissions.isNull()).alias("unreported_count"),
    )


def carbon_intensity(generation: DataFrame) -> DataFrame:
    """Return system-wide energy, emissions and tons per MWh for each hour."""
    return (
        _station_hour_emissions(generation)
        .groupBy("hour")
        .agg(
            F.sum("generation_mw").alias("energy_mwh"),
            F.sum("emissions_tons").alias("emissions_tons"),
        )
        .withColumn("tons_per_mwh", ratio_if_positive("emissions_tons", "energy_mwh"))
    )


def carbon_ledger(generation: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each region's daily energy, clean energy share, emissions and cumulative emissions."""
    station_dim = stations.select(
        "station_id",
        "region",
        F.lower("station_type").isin(*CLEAN_TYPES).alias("clean"),
    )
    daily_totals = (
        join_dimension(_station_hour_emissions(generation), station_dim, "station_id")
        .groupBy(F.coalesce("region", F.lit(UNKNOWN)).alias("region"), utc_day("hour"))
        .agg(
            F.zeroifnull(F.sum("generation_mw")).alias("energy_mwh"),
            F.zeroifnull(F.sum(F.when(F.col("clean"), F.col("generation_mw")))).alias(
                "clean_mwh"
            ),
            F.zeroifnull(F.sum("emissions_tons")).alias("emissions_tons"),
            F.sum("unreported_count").alias("unreported_count"),
        )
    )
    return daily_totals.select(
        "region",
        "day",
        "energy_mwh",
        "clean_mwh",
        ratio_if_positive("clean_mwh", "energy_mwh").alias("clean_share"),
        "emissions_tons",
        F.sum("emissions_tons")
        .over(Window.partitionBy("region").orderBy("day"))
        .alias("cumulative_tons"),
        "unreported_count",
    )


def wind_power_curve(
    generation: DataFrame, stations: DataFrame, weather: DataFrame, bin_kph: int = 5
) -> DataFrame:
    """Return each wind station's capacity factor by regional wind speed bin, with the fleet mean for that bin."""
    wind_stations = stations.where(F.col("station_type") == "wind").select(
        "station_id", "region"
    )
    samples = generation.where(is_finite("capacity_factor")).select(
        "station_id", "time", "capacity_factor"
    )
    enriched = with_weather(
        join_dimension(samples, wind_stations, "station_id", "inner"),
        weather.where(is_finite("wind_kph")),
    )
    station_curves = materialize(
        enriched.where(F.col("wind_kph").isNotNull())
        .groupBy(
            "station_id",
            (F.floor(F.col("wind_kph") / bin_kph) * bin_kph).alias("wind_from_kph"),
        )
        .agg(
            F.count("*").alias("sample_count"),
            F.sum("capacity_factor").alias("factor_sum"),
            F.max("capacity_factor").alias("max_factor"),
        )
    )
    fleet_curve = station_curves.groupBy("wind_from_kph").agg(
        (F.sum("factor_sum") / F.sum("sample_count")).alias("fleet_factor")
    )
    return join_dimension(station_curves, fleet_curve, "wind_from_kph").select(
        "station_id",
        "wind_from_kph",
        "sample_count",
        (F.col("factor_sum") / F.col("sample_count")).alias("mean_factor"),
        "max_factor",
        "fleet_factor",
    )
