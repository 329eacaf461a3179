"""Named queries on generation."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import generation, messages
from wattshed.sources.frames import ensure_parallelism
from wattshed.sources.inputs import read_input, read_inputs

GENERATION_AND_STATIONS = ("power_generation", "grid_stations")


def generation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples, flagging those with an unusual capacity factor or output above station capacity."""
    samples, stations = read_inputs(spark, data_dir, *GENERATION_AND_STATIONS)
    return generation.check_generation(
        samples.drop("fuel_type", "emissions_tons"), stations
    )


def capacity_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean capacity factor and check it against expectations for hydro or wind."""
    return generation.capacity_factor_summary(
        *read_inputs(spark, data_dir, *GENERATION_AND_STATIONS)
    )


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly output and share of generation by fuel type."""
    return generation.generation_mix(read_input(spark, data_dir, "power_generation"))


def carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly system emissions per unit of energy."""
    return generation.carbon_intensity(read_input(spark, data_dir, "power_generation"))


def carbon_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily energy, clean energy share, emissions and cumulative emissions."""
    return generation.carbon_ledger(
        *read_inputs(spark, data_dir, *GENERATION_AND_STATIONS)
    )


def power_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reported capacity factors to power messages with JSON payloads, deriving output from capacity."""
    samples, stations = read_inputs(spark, data_dir, *GENERATION_AND_STATIONS)
    return messages.encode_json(
        messages.build_power_readings(ensure_parallelism(samples), stations)
    )
