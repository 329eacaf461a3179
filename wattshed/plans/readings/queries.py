"""Named queries on sensor readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import cleaning, fleet, messages
from wattshed.operators.bands import check_tolerance
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.frames import ensure_parallelism
from wattshed.sources.inputs import read_input, read_inputs
from wattshed.sources.store import Store

READINGS_AND_CATALOGS = ("sensor_readings", "grid_stations", "reading_types")
MEASUREMENT_COLUMNS = ("time", "sensor_id", "reading_type", "value", "quality_flag")


def tolerance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's deviation from the nominal value and flag readings outside their tolerance band."""
    readings, reading_types = read_inputs(
        spark, data_dir, "sensor_readings", "reading_types"
    )
    return check_tolerance(readings.select(*MEASUREMENT_COLUMNS), reading_types)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its station's name, type, capacity and region."""
    readings, stations = read_inputs(
        spark, data_dir, "sensor_readings", "grid_stations"
    )
    return fleet.enrich_stations(
        readings.select("time", "sensor_id", "reading_type", "value"), stations
    )


def sensor_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected sensors with reporting sensors to find missing and unexpected ones."""
    return fleet.catalog_coverage(*read_inputs(spark, data_dir, *READINGS_AND_CATALOGS))


def validated_readings(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the validated readings table, deduplicated by sensor and time, and the rejected readings table."""
    readings, reading_types = read_inputs(
        spark, data_dir, "sensor_readings", "reading_types"
    )
    table_store = Store(spark, store)
    table_store.overwrite(tables.INVALID_READINGS, cleaning.invalid_readings(readings))
    return table_store.overwrite(
        tables.VALIDATED_READINGS, cleaning.validated_readings(readings, reading_types)
    )


def interpolated_gaps(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the table of hourly means per sensor, interpolating gaps of up to six hours."""
    interpolated_df = cleaning.interpolate_gaps(
        read_input(spark, data_dir, "sensor_readings")
    )
    return Store(spark, store).overwrite(tables.INTERPOLATED_GAPS, interpolated_df)


def latest_readings_per_sensor(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Return the latest ``n`` readings for each sensor."""
    latest_df = fleet.get_latest_readings(
        read_input(spark, data_dir, "sensor_readings"), "sensor_id", n
    )
    return latest_df.select("sensor_id", "position", "time", "value", "quality_flag")


def latest_readings_per_type(
    spark: SparkSession, data_dir: str, *, n: int = 100
) -> DataFrame:
    """Return the latest ``n`` readings for each reading type across the fleet."""
    latest_df = fleet.get_latest_readings(
        read_input(spark, data_dir, "sensor_readings"), "reading_type", n
    )
    return latest_df.select("reading_type", "position", "time", "sensor_id", "value")


def grid_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.LAST_RUN
) -> DataFrame:
    """Return the latest value and status of every expected sensor."""
    return fleet.grid_status(
        *read_inputs(spark, data_dir, *READINGS_AND_CATALOGS), as_of
    )


def dashboard_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's time series for charts, preserving spikes and endpoints."""
    return cleaning.downsample(read_input(spark, data_dir, "sensor_readings"))


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert measurements with a known station and reading type to sensor messages with a JSON payload."""
    readings, stations, reading_types = read_inputs(
        spark, data_dir, *READINGS_AND_CATALOGS
    )
    measurements = ensure_parallelism(readings.select(*MEASUREMENT_COLUMNS))
    return messages.encode_json(
        messages.build_sensor_readings(measurements, stations, reading_types)
    )
