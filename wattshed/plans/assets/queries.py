"""Named queries on stations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.times import DAY, timestamp_lit, utc_day
from wattshed.models import failure
from wattshed.operators import health, outages, spatial
from wattshed.plans import defaults
from wattshed.sources import tables
from wattshed.sources.inputs import read_input, read_inputs
from wattshed.sources.store import Store

READINGS_AND_TYPES = ("sensor_readings", "reading_types")


def equipment_health(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the table of daily health indices per station, which feeds the health heatmap."""
    daily_health = health.equipment_health(
        *read_inputs(spark, data_dir, *READINGS_AND_TYPES)
    )
    return Store(spark, store).overwrite(tables.EQUIPMENT_HEALTH, daily_health)


def remaining_useful_life(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.PERIOD_END
) -> DataFrame:
    """Estimate the number of days until each station's declining health trend reaches 50."""
    readings, reading_types = read_inputs(spark, data_dir, *READINGS_AND_TYPES)
    daily_health = health.equipment_health(
        readings.where(F.col("time") < timestamp_lit(as_of)), reading_types
    )
    return health.remaining_useful_life(daily_health, as_of)


def failure_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = defaults.FAILURE_TRAINING_END,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Predict the probability of a next-day forced outage for holdout days whose outcome is known by ``end``."""
    readings, reading_types, outage_reports = read_inputs(
        spark, data_dir, *READINGS_AND_TYPES, "outages"
    )
    scored = failure.failure_probability(
        health.equipment_health(readings, reading_types), outage_reports, train_until
    )
    return scored.where(
        F.col("day").between(
            utc_day(timestamp_lit(train_until - DAY)),
            utc_day(timestamp_lit(end - 2 * DAY)),
        )
    )


def outage_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Compute each station's downtime and availability, merging overlapping outage reports."""
    return outages.availability(
        *read_inputs(spark, data_dir, "outages", "grid_stations"), start, end
    )


def pre_outage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the affected station's sensor readings in the 24 hours before each outage."""
    return outages.pre_outage_anomalies(
        *read_inputs(spark, data_dir, "outages", *READINGS_AND_TYPES)
    )


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster forced outages by time and location into incidents, such as a passing storm."""
    return outages.outage_incidents(
        *read_inputs(spark, data_dir, "outages", "grid_stations")
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 50 km."""
    return spatial.nearest_stations(read_input(spark, data_dir, "grid_stations"))
